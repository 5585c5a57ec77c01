"""Screening of daily temperatures against a plain version that walks each series."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import statistics
from collections import defaultdict

import pytest

from stratus.operators.anomaly import station_days
from stratus.operators.screening import daily_temperatures, screen_temperatures
from stratus.plans import jobs
from stratus.plans.history import History
from tests.compare import assert_same_rows, spark_rows

SCHEMA = "station string, date date, element string, value_c double"


def plain_reasons(series):
    """``series``: {date: value}; returns {date: reason}."""
    reasons = {d: "range" for d, v in series.items() if not -90 <= v <= 60}

    def passing():
        return sorted((d, v) for d, v in series.items() if d not in reasons)

    months = defaultdict(list)
    for d, v in passing():
        months[d.year, d.month].append((d.day, v))
    for (year, month), values in months.items():
        if len(values) >= 20 and list(months.values()).count(values) > 1:
            reasons |= {dt.date(year, month, day): "copied_month" for day, _ in values}
    runs = []
    for d, v in passing():
        if not runs or runs[-1][0][1] != v:
            runs.append([])
        runs[-1].append((d, v))
    reasons |= {d: "stuck" for run in runs if len(run) >= 20 for d, _ in run}
    now, day = dict(passing()), dt.timedelta(1)
    for d, v in now.items():
        if d - day in now and d + day in now:
            rises = [round(v - now[d - day], 9), round(v - now[d + day], 9)]
            if min(rises) > 25 or max(rises) < -25:
                reasons[d] = "spike"
    months = defaultdict(list)
    for d, v in passing():
        months[d.month].append((d, v))
    for rows in months.values():
        values = [v for _, v in rows]
        if len(values) > 1:
            mean, deviation = statistics.fmean(values), statistics.stdev(values)
            reasons |= {d: "outlier" for d, v in rows if round(abs(v - mean) - 5 * deviation, 9) > 0}
    return reasons


def check(rows):
    """Compare screened rows with the plain version; returns the reasons found."""
    series = defaultdict(dict)
    for r in rows:
        assert r.date not in series[r.station, r.element]
        series[r.station, r.element][r.date] = r.value_c
    expected = {key: plain_reasons(values) for key, values in series.items()}
    for r in rows:
        assert r.reason == expected[r.station, r.element].get(r.date), r
    return {r.reason for r in rows}


def test_each_fault_is_found(spark):
    # Made-up series with one fault of each kind, and near misses.
    rng = random.Random(5)
    first = dt.date(2000, 1, 1)
    rows = {}
    for station in "ABC":
        for i in range(900):
            if rng.random() < 0.97:
                rows[station, first + dt.timedelta(i)] = round(15 - 12 * math.cos(i / 58.1) + rng.gauss(0, 2), 1)
    for d in range(1, 32):
        rows["A", dt.date(2001, 5, d)] = rows["A", dt.date(2001, 7, d)] = 10.0 + d % 7
    for d in range(1, 20):  # too few days to count as a copy
        rows["B", dt.date(2001, 5, d)] = rows["B", dt.date(2002, 5, d)] = 10.0 + d % 7
    for d in range(20, 32):
        for year in (2001, 2002):
            rows.pop(("B", dt.date(year, 5, d)), None)
    for i in range(0, 50, 2):
        rows["B", first + dt.timedelta(100 + i)] = 7.5
        rows.pop(("B", first + dt.timedelta(101 + i)), None)
    rows["C", dt.date(2000, 3, 9)], rows["C", dt.date(2000, 3, 10)], rows["C", dt.date(2000, 3, 11)] = 4.0, 999.9, 5.0
    rows["C", dt.date(2000, 4, 9)], rows["C", dt.date(2000, 4, 10)], rows["C", dt.date(2000, 4, 11)] = 4.0, 31.0, 5.0
    rows["C", dt.date(2000, 8, 9)], rows["C", dt.date(2000, 8, 10)] = -9.0, -9.5
    table = spark.createDataFrame([(s, d, "TMAX", v) for (s, d), v in rows.items()], SCHEMA)
    assert check(screen_temperatures(table).collect()) == {None, "range", "copied_month", "stuck", "spike", "outlier"}
    assert screen_temperatures(table.limit(0)).isEmpty()


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_given_history(spark, data_root, tables, scratch_dir):
    folder = os.path.join(data_root, tables)
    screened = jobs.screen_temperature_history(spark, folder, scratch_dir)
    rows = screened.collect()
    check(rows)
    kept_once = jobs.deduplicate_observations(spark, folder).where("element IN ('TMAX', 'TMIN')")
    columns = ["station", "date", "element", "value_c"]
    assert_same_rows([r.asDict() for r in rows], spark_rows(kept_once), columns)

    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == sum(r.reason is not None for r in rows)
    means = defaultdict(list)
    for r in rows:
        if r.reason is None and r.element == "TMAX":
            means[r.station, r.date.month, r.date.day].append(r.value_c)
    expected = [dict(station=s, month=m, day=d, daily_mean=statistics.fmean(v), n_obs=len(v)) for (s, m, d), v in means.items()]
    assert_same_rows(spark_rows(spark.read.parquet(f"{scratch_dir}/daily_baseline")), expected, list(expected[0]))
    stored = (f"{scratch_dir}/daily_baseline", f"{scratch_dir}/monthly_baseline")
    assert jobs.score_live(spark, folder, stored=stored).count() == jobs.score_live(spark, folder).count()


def test_repeated_input_changes_nothing(spark, odd):
    valid = History(spark, odd).valid
    once, twice = (spark_rows(screen_temperatures(daily_temperatures(station_days(v)))) for v in (valid, valid.union(valid)))
    assert_same_rows(once, twice, ["station", "date", "element", "value_c", "reason"])
