"""The change report of an archive batch and the check against neighbouring stations, by brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.operators.neighbours import neighbour_flags
from stratus.plans import jobs, upsert
from stratus.plans.history import History
from stratus.plans.upsert import RECORD_KEY, change_report, latest_records
from stratus.sources.archive import decode_archive, explode_days, read_partitioned_long, write_partitioned
from stratus.sources.observations import load_long
from tests.compare import assert_same_rows, spark_rows


def plain_changes(existing, landed):
    """``existing`` and ``landed``: (key, day, value) rows."""
    before, after, report = {}, {}, {}
    for key, day, value in existing:
        before.setdefault(key, {}).setdefault(day, set()).update({value} - {None})
    for key, day, value in landed:
        after.setdefault(key, {})[day] = value
    for key, days in after.items():
        old = before.get(key, {})
        had = {d for d, v in old.items() if v}
        has = {d for d, v in days.items() if v is not None}
        row = (key not in before, len(has - had), len(had - has), sum(bool(old[d] - {days[d]}) for d in had & has))
        if any(row):
            report[key] = row
    return report


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_change_report(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    existing = load_long(spark, folder)
    lines = spark.read.parquet(os.path.join(folder, "archive_lines.parquet"))
    batch = explode_days(latest_records(lines))

    def rows(df):
        return [(tuple(r[:4]), r.day, r.value) for r in df.select(*RECORD_KEY, "day", "value").collect()]

    found = {tuple(r[:4]): tuple(r[4:]) for r in jobs.archive_change_report(spark, folder).collect()}
    assert found == plain_changes(rows(existing), rows(batch)) and found


def test_changed_added_and_removed_days(spark):
    def record(*values):
        return "USW00014739202001TMAX" + "".join(f"{v:5}   " for v in values) + "-9999   " * (31 - len(values))

    lines = spark.createDataFrame([("f", 1, record(1, 2, 3)), ("f", 2, record(1, -9999, 4, 5, 6))], "file_name string, line_no int, line string")
    old = [("USW00014739", 2020, 1, d, "TMAX", v) for d, v in [(1, 1), (1, 1), (2, 2), (3, 3), (5, 6), (5, 7), (40, 9)]]
    table = spark.createDataFrame(old, "station string, year int, month int, day int, element string, value int")
    assert [tuple(r[4:]) for r in change_report(lines, table).collect()] == [(False, 1, 2, 2)]
    assert [tuple(r[4:]) for r in change_report(lines, table.limit(0)).collect()] == [(True, 4, 0, 0)]
    merged = explode_days(latest_records(lines))
    assert change_report(lines, merged.union(merged)).isEmpty()
    assert change_report(lines.limit(0), table).isEmpty()


def test_a_stopped_merge_is_finished_by_the_next(spark, scratch_dir, monkeypatch):
    def lines(month, value):
        text = f"USW000147392020{month:02}TMAX" + f"{value:5}   " * 31
        return spark.createDataFrame([("f", 1, text)], "file_name string, line_no int, line string")

    table = f"{scratch_dir}/table"
    write_partitioned(decode_archive(lines(1, 1).union(lines(2, 2))), table)
    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_swap_in", lambda *_: None)  # stops before anything is in place
        upsert.upsert_archive_months(spark, lines(1, 10), table)
    upsert.upsert_archive_months(spark, lines(2, 20), table)
    upsert.upsert_archive_months(spark, lines(3, 30), table)
    values = read_partitioned_long(spark, table).groupBy("month", "value").count().collect()
    assert sorted(map(tuple, values)) == [(1, 10, 31), (2, 20, 31), (3, 30, 31)]


def plain_neighbours(flags, places, radius):
    def distance(a, b):
        (p, l), (q, m) = (map(math.radians, places[x]) for x in (a, b))
        return 6371 * math.acos(max(-1, min(1, math.sin(p) * math.sin(q) + math.cos(p) * math.cos(q) * math.cos(l - m))))

    near = {a: [b for b in places if b != a and distance(a, b) <= radius] for a in places}
    opposite = {"Above": "Below", "Below": "Above"}
    rows = []
    for (station, date), flag in flags.items():
        if flag in opposite:
            around = [flags[n, date] for n in near.get(station, []) if flags.get((n, date))]
            rows.append((station, date, flag, len(around), around.count(flag), around.count(opposite[flag])))
    return sorted(rows)


@pytest.mark.parametrize("radius", [30.0, 500.0, 3000.0, 30000.0])
def test_neighbours_across_date_line_and_poles(spark, radius):
    rng = random.Random(int(radius))
    centres = [(0, 180), (89.5, 0), (-89.5, 40), (48, 11), (-30, -179.9), (51, 0)]
    places = {}
    for i in range(150):
        latitude, longitude = rng.choice(centres)
        places[f"S{i}"] = (max(-90.0, min(90.0, latitude + rng.gauss(0, 3))), (longitude + rng.gauss(0, 5) + 180) % 360 - 180)
    days = [dt.date(2000, 1, 1) + dt.timedelta(d) for d in (0, 1, 91, 92, 300)]
    flags = {(s, d): rng.choice(["Above", "Below", "Average", None]) for s in [*places, "unknown"] for d in days if rng.random() < 0.8}
    table = spark.createDataFrame([(s, d, f) for (s, d), f in flags.items()], "station string, date date, daily_flag string")
    # A repeated station, one without a place, and one without flags change nothing.
    rows = [(s, *p) for s, p in places.items()] + [("S0", *places["S0"]), ("unknown", None, 1.0), ("silent", 48.0, 11.0)]
    stations = spark.createDataFrame(rows, "station string, latitude double, longitude double")
    assert sorted(map(tuple, neighbour_flags(table, stations, radius).collect())) == plain_neighbours(flags, places, radius)


def test_neighbours_on_given_tables(spark, odd):
    h = History(spark, odd)
    flags = {(r.station, r.date): r.daily_flag for r in h.date_flags.collect()}
    places = {r.station: (r.latitude, r.longitude) for r in h.table("stations").collect() if r.latitude is not None and r.longitude is not None}
    found = sorted(map(tuple, jobs.neighbour_flag_check(spark, odd, 3000).collect()))
    assert found == plain_neighbours(flags, places, 3000) and sum(r[3] for r in found)


def test_single_series_ignores_stations(spark, odd, sf0001):
    shuffled = History(spark, odd, series="x")
    assert shuffled.date_flags.select("station").distinct().count() == 1
    combined = jobs.combine_single_series(spark, odd)
    dates = combined.where("source IS NULL")
    assert dates.count() == dates.select("date").distinct().count()
    valid = {}
    for r in History(spark, odd).valid.where("element IN ('TMAX', 'TMIN', 'PRCP')").collect():
        valid.setdefault((r.date, r.element), []).append(r.value_c)
    by_day = {}
    for (date, element), values in valid.items():
        if element == "TMAX":
            by_day.setdefault((date.month, date.day), []).extend(values)
    for r in dates.collect():
        date = r.date.date()
        for element in ("TMAX", "TMIN", "PRCP"):
            values = valid.get((date, element))
            assert (r[element] is None) == (values is None) and (values is None or math.isclose(r[element], np.mean(values), abs_tol=1e-9))
        if (date, "TMAX") in valid:
            departure = round(min(valid[date, "TMAX"]) - np.mean(by_day[date.month, date.day]), 9)
            assert r.daily_flag == ("Above" if departure > 3 else "Below" if departure < -3 else "Average")
    assert combined.where("source = 'api'").count() == jobs.score_live(spark, odd).count()


def test_single_series_of_one_station_equals_the_combined_table(spark, sf0001, scratch_dir):
    for name in ("obs_long", "obs_legacy", "obs_wide", "live_payloads"):
        rows = spark.read.parquet(os.path.join(sf0001, f"{name}.parquet"))
        rows.withColumn("station", F.lit("A")).write.parquet(f"{scratch_dir}/{name}.parquet")
    one = jobs.combine_single_series(spark, scratch_dir)
    assert_same_rows(spark_rows(one), spark_rows(jobs.combine_daily(spark, scratch_dir)), one.columns)
    assert_same_rows(spark_rows(one), spark_rows(jobs.combine_single_series(spark, sf0001)), one.columns)
