"""Stream jobs equal their batch counterparts, across restarts and late redeliveries."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os

import pandas as pd
from pyspark.sql import functions as F

from stratus.operators import live as live_ops
from stratus.plans import jobs
from stratus.plans.history import History
from stratus.schemas import PAYLOAD_SCHEMA
from stratus.sources.payloads import live_readings
from stratus.streaming import archive as archive_stream
from stratus.streaming import baselines as baseline_stream
from stratus.streaming import live as live_stream
from tests.compare import assert_same_rows, spark_rows

SPLIT = dt.datetime(2024, 7, 1)


def _land(df, folder):
    df.write.mode("append").parquet(folder)


def _payloads(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "live_payloads.parquet"))


def test_score_stream_restart_and_redelivery(spark, sf0001, scratch_dir):
    landing, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ckpt"))
    h = History(spark, sf0001)
    lookup_path = os.path.join(scratch_dir, "lookup")
    h.lookup.write.parquet(lookup_path)
    lookup = spark.read.parquet(lookup_path)
    payloads = _payloads(spark, sf0001)
    _land(payloads.where(F.col("received_at") < F.lit(SPLIT)), landing)
    live_stream.score_live_stream(spark, landing, lookup, sink, ckpt)
    _land(payloads.where(F.col("received_at") >= F.lit(SPLIT)), landing)
    live_stream.score_live_stream(spark, landing, lookup, sink, ckpt)
    # A late redelivery of early payloads (exact copies of landed rows).
    _land(payloads.where(F.col("received_at") < F.lit(dt.datetime(2024, 2, 1))), landing)
    out = live_stream.score_live_stream(spark, landing, lookup, sink, ckpt)
    batch = h.scored()
    assert out.count() == out.select("payload_id").distinct().count()
    assert_same_rows(spark_rows(out), spark_rows(batch), batch.columns)

    counts_dir = os.path.join(scratch_dir, "counts")
    live_stream.live_flag_counts_stream(spark, sink, counts_dir)
    counts = live_stream.live_flag_counts_stream(spark, sink, counts_dir)
    expected = batch.where("daily_flag is not null").groupBy("station", "daily_flag").agg(
        F.count(F.lit(1)).alias("readings"))
    assert_same_rows(spark_rows(counts), spark_rows(expected), ["station", "daily_flag", "readings"])


def test_score_stream_broadcasts_no_growing_table(spark, scratch_dir, monkeypatch):
    # Payloads and baselines are made up for the test.
    body = '{"current_weather": {"time": "2024-03-05T12:00", "temperature": 9.5}}'
    rows = spark.createDataFrame([(n, "A", SPLIT, body) for n in range(5)], PAYLOAD_SCHEMA)
    lookup = spark.createDataFrame([("A", 3, 5, 1.0, 9.0)], "station string, month int, day int, daily_mean double, monthly_mean double")
    lookup.write.parquet(f"{scratch_dir}/lookup")
    plans = io.StringIO()
    hint = type(rows).hint

    def explained(df, name, *parameters):
        if name == "rebalance":
            with contextlib.redirect_stdout(plans):
                df.explain()
        return hint(df, name, *parameters)

    monkeypatch.setattr(type(rows), "hint", explained)
    for n in range(2):
        _land(rows.where(F.col("payload_id") >= 3 * n), f"{scratch_dir}/landing")
        out = live_stream.score_live_stream(
            spark, f"{scratch_dir}/landing", spark.read.parquet(f"{scratch_dir}/lookup"), f"{scratch_dir}/sink", f"{scratch_dir}/ckpt")
    assert [(r.payload_id, r.daily_flag, r.monthly_flag) for r in out.orderBy("payload_id").collect()] == [(n, "Above", "Average") for n in range(5)]
    assert "SortMergeJoin" in plans.getvalue() and "Broadcast" not in plans.getvalue()
    # Each of the two batches is joined with the stored ids and with the baselines, and with nothing else.
    assert plans.getvalue().count("SortMergeJoin") == 4


def test_dedup_stream_keeps_each_delivery_once(spark, sf0001, scratch_dir):
    landing, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ckpt"))
    payloads = _payloads(spark, sf0001)
    _land(payloads.where(F.col("received_at") < F.lit(SPLIT)), landing)
    live_stream.live_stream_dedup(spark, landing, sink, ckpt)
    _land(payloads.where(F.col("received_at") >= F.lit(SPLIT)), landing)
    _land(payloads.where(F.col("received_at") < F.lit(dt.datetime(2024, 3, 1))), landing)
    out = live_stream.live_stream_dedup(spark, landing, sink, ckpt)
    expected = payloads.dropDuplicates(["payload_id"])
    assert_same_rows(spark_rows(out), spark_rows(expected), ["payload_id", "station", "received_at", "body"])


def test_files_out_of_order_lose_nothing(spark, sf0001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    payloads = _payloads(spark, sf0001)
    lookup = History(spark, sf0001).lookup
    seen = payloads.limit(0)
    for n, months in enumerate([(5, 6), (1,), (12,), (3, 4), (1, 5)]):
        part = payloads.where(F.month("received_at").isin(*months))
        seen = seen.union(part)
        _land(part, landing)
        if n in (1, 4):
            run = lambda job, *args: job(spark, landing, *args, os.path.join(scratch_dir, job.__name__), os.path.join(scratch_dir, job.__name__ + "_ckpt"), files_per_trigger=1)
            kept = run(live_stream.live_stream_dedup)
            scored = run(live_stream.score_live_stream, lookup)
            assert_same_rows(spark_rows(kept), spark_rows(seen.dropDuplicates(["payload_id"])), ["payload_id", "station", "received_at", "body"])
            expected = live_ops.score_live(live_readings(seen), lookup)
            assert_same_rows(spark_rows(scored), spark_rows(expected), expected.columns)


def test_hourly_stats_stream_matches_brute_force(spark, sf0001, scratch_dir):
    landing, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ckpt"))
    payloads = _payloads(spark, sf0001)
    for month in range(1, 14):
        lo = dt.datetime(2024, 1, 1) + pd.DateOffset(months=month - 1)
        hi = dt.datetime(2024, 1, 1) + pd.DateOffset(months=month)
        _land(payloads.where((F.col("received_at") >= F.lit(lo.to_pydatetime())) & (F.col("received_at") < F.lit(hi.to_pydatetime()))), landing)
    out = live_stream.live_hourly_stats_stream(spark, landing, sink, ckpt, files_per_trigger=2)
    readings = History(spark, sf0001).readings.toPandas()
    readings["window_start"] = readings["time_utc"].dt.floor("h")
    received = pd.to_datetime(readings["received_at"], utc=True).dt.tz_localize(None)
    readings = readings[received <= readings["window_start"] + pd.Timedelta(hours=25)]
    per_reading = readings.sort_values("payload_id").groupby(["station", "time_utc"], as_index=False).first()
    expected = per_reading.groupby(["station", "window_start"]).agg(
        readings=("temperature", "size"), mean_temp=("temperature", "mean"),
        min_temp=("temperature", "min"), max_temp=("temperature", "max")).reset_index()
    cols = ["station", "window_start", "readings", "mean_temp", "min_temp", "max_temp"]
    assert_same_rows(spark_rows(out), expected.to_dict("records"), cols)
    # Payloads landed in order, so each hour was written once, and the last ones are still open.
    written = spark.read.parquet(f"{sink}/hours")
    assert written.count() == written.select("station", "window_start").distinct().count()
    assert len(expected) * 0.95 < written.count() < len(expected)

    # The same payloads in another order, in several runs: nothing is lost.
    other = os.path.join(scratch_dir, "other")
    for months in ((5, 6), (1, 12), (3, 4, 7, 8), (2, 9, 10, 11)):
        _land(payloads.where(F.month("received_at").isin(*months)), f"{other}/landing")
        again = live_stream.live_hourly_stats_stream(spark, f"{other}/landing", f"{other}/sink", f"{other}/ckpt", files_per_trigger=3)
    assert_same_rows(spark_rows(again), expected.to_dict("records"), cols)


def test_stream_ingest_equals_batch(spark, sf0001, scratch_dir):
    landing, sink, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "sink", "ckpt"))
    lines = spark.read.parquet(os.path.join(sf0001, "archive_lines.parquet"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    half = files[: len(files) // 2]
    _land(lines.where(F.col("file_name").isin(half)), landing)
    archive_stream.stream_ingest_archive(spark, landing, sink, ckpt)
    _land(lines.where(~F.col("file_name").isin(half)), landing)
    out = archive_stream.stream_ingest_archive(spark, landing, sink, ckpt)
    expected = jobs.ingest_archive(spark, sf0001, os.path.join(scratch_dir, "batch"))
    assert_same_rows(spark_rows(out), spark_rows(expected), expected.columns)


def test_incremental_baseline_any_split(spark, sf0001, scratch_dir):
    landing, state, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "state", "ckpt"))
    h = History(spark, sf0001)
    tmax = h.valid.where("element = 'TMAX'").select("station", "date", "month", "day", "value_c")
    for decade in (2010, 1950, 1990, 1970, 2000, 1960, 1980, 2020):
        part = tmax.where((F.year("date") >= decade) & (F.year("date") < decade + 10))
        _land(part, landing)
        baseline_stream.maintain_daily_baseline(spark, landing, state, ckpt)
    out = baseline_stream.maintain_daily_baseline(spark, landing, state, ckpt)
    expected = jobs.daily_baseline(spark, sf0001, os.path.join(scratch_dir, "daily"))
    assert_same_rows(spark_rows(out), spark_rows(expected), ["station", "month", "day", "daily_mean", "n_obs"])


def test_baseline_files_follow_the_rows_and_not_the_shuffle_partitions(spark, scratch_dir):
    # Observations are made up for the test.
    landing, state, ckpt = (os.path.join(scratch_dir, p) for p in ("landing", "state", "ckpt"))
    for year in (2001, 2002, 2003):
        rows = [("A", dt.date(year, 5, 1), 5, 1, float(year)), ("B", dt.date(year, 5, 2), 5, 2, 1.0)]
        _land(spark.createDataFrame(rows, baseline_stream.TMAX_BATCH_SCHEMA).coalesce(1), landing)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        out = baseline_stream.maintain_daily_baseline(spark, landing, state, ckpt, files_per_trigger=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sorted(map(tuple, out.collect())) == [("A", 5, 1, 6006.0, 3, 2002.0), ("B", 5, 2, 3.0, 3, 1.0)]
    assert sum(len(files) for folder in (state, ckpt) for _, _, files in os.walk(folder)) < 50
