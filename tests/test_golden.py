"""Hand-worked cases for the operators, on small tables built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stratus.operators import anomaly, daily, live, normalize
from stratus.sources import archive, observations, payloads


def slot(v: str) -> str:
    return v.rjust(5) + "   "


def line(station="USW00014739", year="2020", month="01", element="TMAX", slots=None) -> str:
    slots = slots if slots is not None else ["-9999"] * 31
    return f"{station:<11}{year}{month}{element}" + "".join(slot(s) for s in slots)


def test_decode_slots_and_scaling(spark):
    slots = ["217", "-123", "-9999", "", "1.5"] + ["0"] * 26
    lines = spark.createDataFrame(
        [("f", 1, line(slots=slots)), ("f", 2, line(element="TAVG", slots=["-50"] + ["-9999"] * 30)),
         ("f", 3, line(element="PRCP", slots=["25"] + ["-9999"] * 30))],
        "file_name string, line_no int, line string",
    )
    rows = archive.decode_archive(lines).where("day <= 5").orderBy("element", "day").collect()
    tmax = [(r.value, r.value_c) for r in rows if r.element == "TMAX"]
    assert tmax == [(217, 21.7), (-123, -12.3), (None, None), (None, None), (None, None)]
    assert [(r.value, r.value_c) for r in rows if r.element == "TAVG"][0] == (-50, -5.0)
    assert [(r.value, r.value_c) for r in rows if r.element == "PRCP"][0] == (25, 25.0)


def test_short_blank_and_bad_lines_give_31_rows(spark):
    cut = line(slots=["10", "20"] + ["-9999"] * 29)[: 21 + 16]
    lines = spark.createDataFrame(
        [("f", 1, cut), ("f", 2, ""), ("f", 3, line(year="abcd")), ("f", 4, line(month="13"))],
        "file_name string, line_no int, line string",
    )
    out = archive.decode_archive(lines)
    counts = {r.k: r.n for r in out.groupBy(F.col("station").alias("k")).count().withColumnRenamed("count", "n").collect()}
    assert sum(counts.values()) == 4 * 31
    cut_rows = out.where((F.col("year") == 2020) & (F.col("month") == 1)).orderBy("day").collect()
    assert [r.value for r in cut_rows[:3]] == [10, 20, None]
    assert out.where(F.col("station") == "").count() == 31
    assert out.where(F.col("year").isNull() & (F.col("station") == "USW00014739")).count() == 31
    assert out.where(F.col("month") == 13).count() == 31


def test_reject_reasons(spark):
    good = line(slots=["1"] * 31)
    rows = [
        ("f", 1, "   "), ("f", 2, good[:200]), ("f", 3, good.replace("2020", "20x0", 1)),
        ("f", 4, good[:15] + "13" + good[17:]), ("f", 5, good[:17] + "tmax" + good[21:]),
        ("f", 6, good + "\r"), ("f", 7, good.rstrip()), ("f", 8, good),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.line_no: r.reason for r in archive.archive_line_rejects(lines).collect()}
    assert got == {1: "blank", 2: "short", 3: "bad_year", 4: "bad_month", 5: "bad_element"}


def test_legacy_conversion(spark):
    legacy = spark.createDataFrame(
        [("S", "2020", "1", "7", "TMAX", 320.0), ("S", "2020", "1", "7.9", "TMIN", 500.0),
         ("S", " 2020", "1", "x", "TMAX", -400.0), ("S", "2020", "1", "7", "PRCP", 50.0),
         ("S", "2020", "1", "7", None, 1.0), ("S", "2020", "1", "7", "TMAX", None)],
        "station string, year string, month string, day string, datatype string, value double",
    )
    rows = normalize.convert_legacy(legacy).orderBy("element", "value_c").collect()
    got = [(r.element, r.year, r.day, round(r.value_c, 9)) for r in rows]
    assert got == [("PRCP", 2020, 7, 50.0), ("TMAX", 2020, None, -40.0), ("TMAX", 2020, 7, 0.0), ("TMIN", 2020, 7, 10.0)]
    assert round(normalize.convert_legacy(legacy, convert_all=True).where("element = 'PRCP'").first().value_c, 9) == -15.0


def test_melt_wide(spark):
    wide = spark.createDataFrame(
        [("S", 2020, 1, 1, 10.0, None, 0.0, 5.0), ("S", 2020, 1, 2, None, None, None, None),
         ("S", 2020, 1, 3, float("nan"), 1.0, None, None)],
        "station string, year int, month int, day int, TMAX double, TMIN double, PRCP double, windspeed double",
    )
    got = sorted((r.day, r.element, r.value_c, r.windspeed) for r in normalize.melt_wide(wide).collect())
    assert got == [(1, "PRCP", 0.0, 5.0), (1, "TMAX", 10.0, 5.0), (3, "TMIN", 1.0, None)]


def test_partition_recovery(spark):
    df = spark.createDataFrame(
        [(None, 1, "raw/year=2020/month=1/a.parquet"), (None, 1, "raw/year=2020/month=1/a.parquet"),
         (1999, 2, "raw/year=2020/month=2/b.parquet"), (None, 2, "raw/year=2020/month=2/b.parquet"),
         (None, None, "raw/year=__HIVE_DEFAULT_PARTITION__/month=3/c.parquet")],
        "year int, month int, source_path string",
    )
    got = sorted(
        [(r.source_path[-9:], r.year, r.month) for r in observations.recover_partitions(df).collect()],
        key=lambda t: (t[0], t[1] or 0),
    )
    assert got == [("a.parquet", 2020, 1), ("a.parquet", 2020, 1), ("b.parquet", None, 2),
                   ("b.parquet", 1999, 2), ("c.parquet", None, 3)]


HISTORY = [  # station, date, TMAX: the hand-worked history (one station)
    ("2020-01-01", 0.0), ("2021-01-01", 4.0), ("2022-01-01", 8.0),
    ("2020-01-02", 8.5), ("2021-01-02", 14.5), ("2020-02-29", 20.0),
]


def history_valid(spark, extra=()):
    rows = [("S1", dt.date.fromisoformat(d), "TMAX", v) for d, v in HISTORY] + list(extra)
    df = spark.createDataFrame(rows, "station string, date date, element string, value_c double")
    return df.select(
        "station", "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), "element", "value_c", F.lit(None).cast("double").alias("windspeed"),
    )


def test_flags_with_exact_ties_and_leap_day(spark):
    valid = history_valid(spark)
    days = anomaly.station_days(valid)
    flags = {
        str(r.date): (r.daily_flag, r.monthly_flag)
        for r in anomaly.date_flags(anomaly.flag_days(days, anomaly.baseline_lookup(days))).collect()
    }
    assert flags == {
        "2020-01-01": ("Below", "Below"), "2021-01-01": ("Average", "Average"),
        "2022-01-01": ("Above", "Average"), "2020-01-02": ("Average", "Average"),
        "2021-01-02": ("Average", "Above"), "2020-02-29": ("Average", "Average"),
    }


def test_flags_spread_to_other_elements_and_duplicates(spark):
    extra = [("S1", dt.date(2020, 1, 1), "TMIN", -5.0), ("S1", dt.date(2020, 1, 3), "TMIN", -5.0),
             ("S1", dt.date(2020, 1, 1), "TMAX", 4.0)]
    valid = history_valid(spark, extra)
    days = anomaly.station_days(valid)
    fd = anomaly.flag_days(days, anomaly.baseline_lookup(days))
    flagged = anomaly.flag_history(valid, anomaly.date_flags(fd))
    assert flagged.count() == len(HISTORY) + 3
    got = {(str(r.date), r.element, r.value_c): r.daily_flag for r in flagged.collect()}
    assert got[("2020-01-01", "TMIN", -5.0)] == "Below"
    assert got[("2020-01-03", "TMIN", -5.0)] is None
    pivot = {str(r.date): r.TMAX for r in daily.pivot_daily(days).collect()}
    assert pivot["2020-01-01"] == 2.0


def test_second_station_keeps_its_own_flags(spark):
    other = [("S2", dt.date.fromisoformat(d), "TMAX", v + 100) for d, v in HISTORY]
    valid = history_valid(spark, other)
    days = anomaly.station_days(valid)
    fd = anomaly.date_flags(anomaly.flag_days(days, anomaly.baseline_lookup(days)))
    by = {(r.station, str(r.date)): r.daily_flag for r in fd.collect()}
    for d, _ in HISTORY:
        assert by[("S1", d)] == by[("S2", d)]


def test_live_scoring_across_daylight_saving(spark):
    valid = history_valid(spark)
    lookup = anomaly.baseline_lookup(anomaly.station_days(valid))
    # Made-up service responses.
    bodies = [
        (1, '{"current_weather":{"time":"2024-01-02T03:00","temperature":7.5,"windspeed":3.0}}'),
        (2, '{"current_weather":{"time":"2024-01-15T17:00","temperature":3.9}}'),
        (3, '{"current_weather":{"time":"2024-03-10T06:45","temperature":1}}'),
        (4, '{"current_weather":{"time":"2024-03-10T07:00","temperature":1}}'),
        (5, '{"current_weather":{"time":"2024-11-03T05:30","temperature":1}}'),
        (6, '{"current_weather":{"time":"2024-11-03T06:30","temperature":1}}'),
    ]
    df = spark.createDataFrame(
        [(i, "S1", dt.datetime(2024, 1, 1), b) for i, b in bodies],
        "payload_id bigint, station string, received_at timestamp, body string",
    )
    scored = {r.payload_id: r for r in live.score_live(payloads.live_readings(df), lookup).collect()}
    assert (scored[1].date, scored[1].daily_flag, scored[1].monthly_flag) == (dt.datetime(2024, 1, 1, 22, 0), "Above", "Average")
    assert (scored[1].windspeed, scored[2].windspeed) == (3.0, None)
    assert (scored[2].date, scored[2].daily_flag, scored[2].monthly_flag) == (dt.datetime(2024, 1, 15, 12, 0), None, "Below")
    assert scored[3].date == dt.datetime(2024, 3, 10, 1, 45) and scored[4].date == dt.datetime(2024, 3, 10, 3, 0)
    assert scored[5].date == scored[6].date == dt.datetime(2024, 11, 3, 1, 30)
    assert scored[3].daily_flag is None and scored[3].monthly_flag is None


def test_payload_reject_reasons(spark):
    # Made-up service responses, some deliberately broken.
    bodies = {
        1: '{"current_weather":{"time":"2024-01-02T03:00","temperature":7.5',
        2: "{}",
        3: '{"error":true,"reason":"Service temporarily unavailable"}',
        4: '{"current_weather":{"temperature":7.5}}',
        5: '{"current_weather":{"time":"2024-01-02T03:00Z","temperature":7.5}}',
        6: '{"current_weather":{"time":"2024-01-02T03:00:00+00:00","temperature":7.5}}',
        7: '{"current_weather":{"time":"2024-01-02T03:00","temperature":null}}',
        8: '{"current_weather":{"time":"2024-01-02T03:00","temperature":"7.5"}}',
        9: '{"current_weather":{"time":"2024-01-02T03:00:30","temperature":7}}',
        10: "[1, 2]",
        11: '{"current_weather":{"time":null,"temperature":1}}',
    }
    rows = [(i, "S1", dt.datetime(2024, 1, 1), b) for i, b in bodies.items()]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "payload_id bigint, station string, received_at timestamp, body string")
    got = {r.payload_id: r.reason for r in payloads.payload_rejects(df).collect()}
    assert got == {1: "bad_json", 2: "no_current_weather", 3: "no_current_weather", 4: "no_time",
                   5: "bad_time", 6: "bad_time", 7: "no_temperature", 8: "no_temperature",
                   10: "bad_json", 11: "no_time"}
    assert [r.payload_id for r in payloads.live_readings(df).collect()] == [9]


def test_station_zones_fall_back(spark):
    stations = spark.createDataFrame(
        [("A", " America/Denver"), ("B", None), ("C", "Mars/Olympus"), ("D", "  ")],
        "station string, timezone string",
    )
    zones = {r.station: r.zone for r in live.station_zones(stations, live.valid_zone_names(spark)).collect()}
    assert zones == {"A": "America/Denver", "B": "America/New_York", "C": "America/New_York", "D": "America/New_York"}
