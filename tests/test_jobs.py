"""Round trips, brute-force comparisons and held-out accuracy on the smallest data folder."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from stratus.operators import climate, forecast
from stratus.plans import jobs
from stratus.plans.history import History
from stratus.sources import archive
from stratus.sources.export import read_combined_csv
from tests.compare import assert_same_rows, spark_rows


def test_ingest_round_trip_and_replace(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "long")
    first_count = jobs.ingest_archive(spark, sf0001, out).count()
    second = jobs.ingest_archive(spark, sf0001, out)
    lines = spark.read.parquet(os.path.join(sf0001, "archive_lines.parquet"))
    assert first_count == second.count() == lines.count() * 31
    expected = archive.decode_archive(lines)
    assert_same_rows(spark_rows(second), spark_rows(expected), expected.columns)
    assert any("year=" in f for f in second.inputFiles())


def test_export_round_trip(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    result = jobs.daily_refresh(spark, sf0001, out).first()
    back = read_combined_csv(spark, out)
    combined = jobs.combine_daily(spark, sf0001)
    assert result.record_count == combined.count() == back.count()
    assert_same_rows(spark_rows(back), spark_rows(combined), combined.columns)


def test_export_order_history_then_live(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "export")
    jobs.daily_refresh(spark, sf0001, out)
    import glob

    import pandas as pd

    files = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    frame = pd.concat([pd.read_csv(f, dtype=str, keep_default_na=False) for f in files])
    is_live = (frame["source"] == "api").tolist()
    assert is_live == sorted(is_live)
    hist = frame[frame["source"] != "api"]
    assert list(zip(hist.station, hist.date)) == sorted(zip(hist.station, hist.date))


def test_upsert_is_idempotent_and_replaces_records(spark, sf0001, scratch_dir):
    from stratus.plans.upsert import upsert_archive_months

    table = os.path.join(scratch_dir, "table")
    once = spark_rows(jobs.upsert_archive_months(spark, sf0001, table))
    assert len(once) > 0
    lines = spark.read.parquet(os.path.join(sf0001, "archive_lines.parquet"))
    upsert_archive_months(spark, lines, table)
    twice = spark_rows(archive.read_partitioned_long(spark, table))
    cols = ["station", "year", "month", "day", "element", "value", "value_c"]
    assert_same_rows(twice, once, cols)
    keys = {(r["station"], r["year"], r["month"], r["element"]) for r in spark_rows(
        archive.decode_month_records(lines).where("year is not null and month is not null"))}
    per_key = {}
    for r in twice:
        k = (r["station"], r["year"], r["month"], r["element"])
        if k in keys:
            per_key[k] = per_key.get(k, 0) + 1
    assert set(per_key.values()) == {31}


def _brute_streaks(rows, min_days):
    rows = sorted(rows)
    out, run = [], []
    for station, date, flag, tmax_min, tmax_max in rows + [(None, None, None, None, None)]:
        if run and (station != run[-1][0] or flag != run[-1][2] or (date - run[-1][1]).days != 1):
            if len(run) >= min_days:
                peak = max(r[4] for r in run) if run[0][2] == "Above" else min(r[3] for r in run)
                out.append((run[0][0], run[0][2], run[0][1], run[-1][1], len(run), peak))
            run = []
        if flag in ("Above", "Below"):
            run.append((station, date, flag, tmax_min, tmax_max))
        else:
            run = [] if flag is not None or station is None else run
    return sorted(out)


def test_anomaly_streaks_brute_force(spark, sf001):
    h = History(spark, sf001)
    rows = [
        (r.station, r.date, r.daily_flag, r.tmax_min, r.tmax_max)
        for r in h.flagged_days.where("tmax_n > 0").collect()
    ]
    expected = _brute_streaks(rows, 2)
    got = sorted(tuple(r) for r in climate.anomaly_streaks(h.flagged_days, 2).collect())
    assert got == expected


def test_gap_fill_brute_force(spark, sf001):
    h = History(spark, sf001)
    series = {}
    for r in h.days.where("tmax_n > 0").collect():
        series.setdefault(r.station, {})[r.date] = r.tmax_sum / r.tmax_n
    expected = []
    for station, s in series.items():
        dates = sorted(s)
        for a, b in zip(dates, dates[1:]):
            gap = (b - a).days - 1
            if 1 <= gap <= 3:
                for k in range(1, gap + 1):
                    d = a + dt.timedelta(days=k)
                    expected.append({"station": station, "date": d, "before_date": a, "after_date": b,
                                     "tmax_filled": s[a] + (s[b] - s[a]) * k / (gap + 1)})
    got = spark_rows(jobs.gap_fill_tmax(spark, sf001))
    assert_same_rows(got, expected, ["station", "date", "tmax_filled", "before_date", "after_date"])


def test_approx_quantiles_within_rank_bound(spark, sf001):
    h = History(spark, sf001)
    groups = {}
    for r in h.valid.where("element = 'TMAX'").select("station", "month", "value_c").collect():
        groups.setdefault((r.station, r.month), []).append(r.value_c)
    for r in jobs.approx_tmax_quantiles(spark, sf001).collect():
        values = sorted(groups[(r.station, r.month)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf001):
    readings = History(spark, sf001).readings
    exact = {r.station: r.n for r in readings.groupBy("station").agg(F.count_distinct("time_utc").alias("n")).collect()}
    for r in jobs.approx_distinct_readings(spark, sf001).collect():
        assert abs(r.approx_readings - exact[r.station]) <= 0.05 * exact[r.station]


def test_forecast_beats_climatology_on_persistent_series(spark):
    import random

    random.seed(7)
    rows, a = [], 0.0
    start = dt.date(2000, 1, 1)
    for k in range(1500):
        a = 0.8 * a + random.gauss(0, 2)  # made-up persistent departures
        d = start + dt.timedelta(days=k)
        rows.append(("S", d, d.year, d.month, d.day, 10.0 + a))
    pivot = spark.createDataFrame(rows, "station string, date date, year int, month int, day int, TMAX double")
    lookup = spark.createDataFrame(
        [("S", m, d, 10.0, 10.0) for m in range(1, 13) for d in range(1, 32)],
        "station string, month int, day int, daily_mean double, monthly_mean double",
    )
    cut = start + dt.timedelta(days=1400)
    errors_model, errors_clim = [], []
    for issue in range(1400, 1490, 5):
        day = start + dt.timedelta(days=issue)
        train = pivot.where(F.col("date") <= F.lit(day))
        fc = {r.target_date: r.tmax_forecast for r in forecast.forecast_daily_tmax(train, lookup, 1).collect()}
        truth = {r[1]: r[5] for r in rows}
        for t, v in fc.items():
            errors_model.append(abs(v - truth[t]))
            errors_clim.append(abs(10.0 - truth[t]))
    assert cut and sum(errors_model) < sum(errors_clim)


def test_predict_flag_beats_majority_on_held_out_days(spark):
    import random

    random.seed(3)
    flags, f = [], "Average"
    for _ in range(2000):
        if random.random() < 0.2:  # made-up flag runs
            f = random.choice(["Above", "Average", "Below"])
        flags.append(f)
    start = dt.date(2000, 1, 1)
    rows = [("S", start + dt.timedelta(days=k), fl) for k, fl in enumerate(flags)]
    df = spark.createDataFrame(rows, "station string, date date, daily_flag string")
    hits = majority_hits = total = 0
    for k in range(1900, 1999, 9):
        train = df.where(F.col("date") <= F.lit(start + dt.timedelta(days=k)))
        pred = forecast.predict_anomaly_flag(train).first().predicted_flag
        truth = flags[k + 1]
        hits += pred == truth
        majority_hits += max(set(flags[:k + 1]), key=flags[:k + 1].count) == truth
        total += 1
    assert hits >= majority_hits and hits / total > 0.5


def test_checks_pass_and_fail(spark, sf001):
    rows = {r.check: r for r in jobs.check_row_count(spark, sf001, min_rows=1).collect()}
    assert rows["row_count"].passed
    rows = {r.check: r for r in jobs.check_row_count(spark, sf001, min_rows=10**9).collect()}
    assert not rows["row_count"].passed
    cols = {r.check: r for r in jobs.check_columns(spark, sf001).collect()}
    assert all(r.passed for r in cols.values())
    from stratus.operators import quality

    missing = {r.check: r for r in quality.check_columns(History(spark, sf001).flagged, ("station", "nope")).collect()}
    assert missing["column:nope"].observed == 0 and not missing["column:nope"].passed
    temps = {r.check: r for r in jobs.check_temperature_range(spark, sf001).collect()}
    assert temps["temperature_out_of_range"].observed > 0 and not temps["temperature_out_of_range"].passed
