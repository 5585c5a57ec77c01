"""Inputs at the edge of what the services and stations send."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from zoneinfo import ZoneInfo

import pytest

from pyspark.sql import functions as F

from stratus.plans import jobs
from stratus.operators import live
from stratus.operators.forecast import forecast_daily_tmax
from stratus.schemas import PAYLOAD_SCHEMA
from stratus.sources import payloads
from stratus.sources.payloads import decode_live_payloads, payload_rejects

# Bodies made up for these tests.
BODY = '{"current_weather": {"time": "%s", "temperature": %s, "winddirection": %s}}'


@pytest.mark.parametrize(
    "time, temperature, direction, expected, reason",
    [
        ("2024-01-01T00:00", "1.5", "210.0", (1.5, 210), None),
        ("2024-01-01T00:00", '"Infinity"', "210", (None, 210), "no_temperature"),
        ("2024-01-01T00:00\\n", "1.5", '"north"', (1.5, None), "bad_time"),
    ],
)
def test_payload_fields(spark, time, temperature, direction, expected, reason):
    row = (1, "USW00000001", dt.datetime(2024, 1, 1), BODY % (time, temperature, direction))
    payloads = spark.createDataFrame([row], "payload_id long, station string, received_at timestamp, body string")
    decoded = decode_live_payloads(payloads).first()
    assert (decoded.temperature, decoded.winddirection) == expected
    assert [r.reason for r in payload_rejects(payloads).collect()] == ([reason] if reason else [])


def test_forecast_of_a_station_with_one_year_is_its_climatology(spark):
    days = [("A", dt.date(2020, 1, d), 1, d, 10.0 + d) for d in range(1, 6)]
    pivot = spark.createDataFrame(days, "station string, date date, month int, day int, TMAX double")
    lookup = pivot.selectExpr("station", "month", "day", "TMAX AS daily_mean", "12.0D AS monthly_mean")
    rows = forecast_daily_tmax(pivot, lookup).collect()
    assert len(rows) == 7
    assert {r.phi for r in rows} == {0.0}
    assert all(r.tmax_forecast == r.climatology for r in rows)


def test_payloads_must_be_one_complete_json_object(spark):
    # Made-up bodies.
    good = '{"current_weather":{"time":"2024-01-01T00:00","temperature":1.5},"z":[1,{"a":2}]}'
    reasons = {
        good: None, f" {good}\n": None, f"{good} x": "bad_json", good + good: "bad_json", f"{good},{good}": "bad_json", f"{good}]": "bad_json",
        f'{good},{{"_length":1}}] x': "bad_json", good[:-1]: "bad_json", "[1]": "bad_json", "": "bad_json", "{}": "no_current_weather",
        '{"current_weather":5}': "no_current_weather", '{"current_weather":[1]}': "no_current_weather", '{"current_weather":null}': "no_current_weather",
        '{"current_weather":{"time":"2024-01-01T00:00","temperature":{"a":1}}}': "no_temperature",
    }
    when = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(i, "S", when, body) for i, body in enumerate(reasons)], PAYLOAD_SCHEMA)
    rejected = {r.payload_id: r.reason for r in payloads.payload_rejects(rows).collect()}
    assert rejected == {i: reason for i, reason in enumerate(reasons.values()) if reason}
    assert {r.payload_id for r in payloads.live_readings(rows).collect()} == {0, 1}


def test_profile_equals_the_tables_that_it_counts(spark, odd):
    paths = set()
    loaded = 0
    for name in ("obs_long", "obs_legacy", "obs_wide"):
        column = [r[0] for r in spark.read.parquet(f"{odd}/{name}.parquet").select("source_path").collect()]
        paths, loaded = paths | set(column) - {None}, loaded + len(column)
    flagged = jobs.flag_history(spark, odd)
    live_rows = jobs.score_live(spark, odd).count()
    expected = (
        len(paths), loaded, jobs.normalize_layouts(spark, odd).count(), flagged.count(), flagged.select("element").distinct().count(),
        live_rows, jobs.combine_daily(spark, odd).count(),
    )
    assert [tuple(r) for r in jobs.dataset_profile(spark, odd).collect()] == [expected]


def test_column_checks_equal_counts_over_all_rows(spark, odd):
    flagged = jobs.flag_history(spark, odd)
    columns = ("station", "date", "element", "value_c", "daily_flag", "monthly_flag")
    counts = flagged.agg(*[F.count(c).alias(c) for c in columns]).first()
    assert [tuple(r) for r in jobs.check_columns(spark, odd).collect()] == [(f"column:{c}", counts[c], True) for c in columns]
    checks = {r.check: r.observed for r in jobs.validate_history(spark, odd).where("station IS NULL").collect()}
    assert checks["row_count"] == flagged.count() and checks["column:daily_flag"] == counts.daily_flag


def test_live_days_equal_a_plain_count(spark, odd):
    zone = ZoneInfo("America/New_York")
    days = {}
    for r in jobs.live_readings_distinct(spark, odd).collect():
        date = r.time_utc.replace(tzinfo=dt.timezone.utc).astimezone(zone).date()
        days.setdefault((r.station, date), []).append((r.temperature, r.time_utc.replace(minute=0, second=0)))
    daily = {(r.station, r.month, r.day): r.daily_mean for r in jobs.daily_baseline(spark, odd).collect()}
    monthly = {(r.station, r.month): r.monthly_mean for r in jobs.monthly_baseline(spark, odd).collect()}

    def flag(value, mean):
        departure = mean is not None and round(value - mean, 9)
        return None if mean is None else "Above" if departure > 3 else "Below" if departure < -3 else "Average"

    expected = []
    for (station, date), readings in days.items():
        top = max(t for t, _ in readings)
        flags = flag(top, daily.get((station, date.month, date.day))), flag(top, monthly.get((station, date.month)))
        expected.append((station, date, top, min(t for t, _ in readings), len(readings), len({h for _, h in readings}), *flags))
    assert sorted(map(tuple, jobs.live_daily_extremes(spark, odd).collect()), key=str) == sorted(expected, key=str)


def test_payload_conflicts_take_one_shuffle(spark, capsys):
    # Payloads are made up for the test.
    def row(n, temperature, wind="1.5", time="2024-03-05T12:00"):
        return n, "A", dt.datetime(2024, 3, 5), f'{{"current_weather": {{"time": "{time}", "temperature": {temperature}, "windspeed": {wind}}}}}'

    rows = [row(1, "9.5"), row(1, "9.5"), row(2, "8.5"), row(3, "null"), row(4, "0.0", time="b"), row(5, "-0.0", time="b"), row(6, "1", "2", "c"), row(7, "1", "3", "c")]
    found = live.reading_payload_conflicts(spark.createDataFrame(rows, PAYLOAD_SCHEMA))
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted(map(tuple, found.collect())) == [("A", "2024-03-05T12:00", 3, 2, 1), ("A", "c", 2, 1, 2)]


def test_each_body_is_parsed_once(spark):
    # The payload is made up for the test.
    body = '{"current_weather": {"time": "2024-03-05T12:00", "temperature": 9.5, "windspeed": 3}}'
    rows = spark.createDataFrame([(1, "A", dt.datetime(2024, 3, 5, 12), body)], PAYLOAD_SCHEMA)
    readings = payloads.live_readings(rows)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        readings.explain()
    assert plan.getvalue().count("from_json") == 1
    assert [(r.payload_id, r.temperature, r.windspeed) for r in readings.collect()] == [(1, 9.5, 3.0)]


def test_conflict_groups_stay_spread_over_all_partitions(spark):
    # Payloads are made up for the test.
    body = '{{"current_weather": {{"time": "2024-03-05T12:{:02}", "temperature": {}}}}}'
    rows = [(60 * t + m, "A", dt.datetime(2024, 3, 5, 13), body.format(m, t)) for t in (1, 2) for m in range(60)]
    found = live.reading_payload_conflicts(spark.createDataFrame(rows, PAYLOAD_SCHEMA))
    assert found.count() == 60
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
