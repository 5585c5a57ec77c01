"""A store refreshed bit by bit equals the combined table of all input."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from stratus.plans import jobs
from stratus.plans.refresh import CombinedStore, merge_batches, read_combined, refresh_combined
from tests.compare import assert_same_rows, spark_rows


def tables(spark, folder):
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("obs_long", "obs_legacy", "obs_wide", "live_payloads")]


def test_refresh_bit_by_bit(spark, odd, scratch_dir):
    long, legacy, wide, payloads = tables(spark, odd)
    expected = jobs.combine_daily(spark, odd)
    early = payloads.where(F.col("received_at") < F.lit(dt.datetime(2024, 6, 1)))
    some = F.pmod(F.xxhash64("source_path"), F.lit(3)) == 0
    # Live rows first, without any history to judge them by, then half of the files, then only what is new, then all.
    refresh_combined(spark, scratch_dir, long.limit(0), legacy.limit(0), wide.limit(0), early)
    assert read_combined(spark, scratch_dir).where("daily_flag IS NOT NULL").isEmpty()
    refresh_combined(spark, scratch_dir, long.where(some), legacy, wide.limit(0), early)
    # What a refresh that stopped midway leaves behind.
    next_batch = CombinedStore(spark, scratch_dir).next
    for table in ("combined", "days", "rewritten"):
        CombinedStore(spark, scratch_dir).read(table).drop("batch").write.parquet(f"{scratch_dir}/{table}/batch={next_batch}")
    refresh_combined(spark, scratch_dir, long.where(~some), legacy.limit(0), wide.where(some), payloads.limit(0))
    merge_batches(spark, scratch_dir)
    found = refresh_combined(spark, scratch_dir, long, legacy, wide, payloads)
    assert_same_rows(spark_rows(found), spark_rows(expected), expected.columns)

    batches = CombinedStore(spark, scratch_dir).next
    again = refresh_combined(spark, scratch_dir, long, legacy, wide, payloads)
    assert CombinedStore(spark, scratch_dir).next == batches
    assert again.exceptAll(found).isEmpty() and found.exceptAll(again).isEmpty()
    store = CombinedStore(spark, scratch_dir)
    for table, job in (("daily_baseline", jobs.daily_baseline), ("monthly_baseline", jobs.monthly_baseline)):
        baseline = job(spark, odd, f"{scratch_dir}/expected-{table}")
        assert_same_rows(spark_rows(store.current(table)), spark_rows(baseline), baseline.columns)


def test_stations_without_new_history_keep_their_rows(spark, sf0001, scratch_dir):
    long, legacy, wide, payloads = tables(spark, sf0001)
    refresh_combined(spark, scratch_dir, long, legacy, wide.limit(0), payloads.limit(0))
    refresh_combined(spark, scratch_dir, long, legacy, wide, payloads)
    rows = CombinedStore(spark, scratch_dir).read("combined")
    renewed = {r.station for r in wide.select("station").distinct().collect()}
    untouched = rows.where(~F.col("station").isin(*renewed))
    assert untouched.where("batch = 0").count() > 0 and untouched.where("batch = 1 AND source IS NULL").isEmpty()
