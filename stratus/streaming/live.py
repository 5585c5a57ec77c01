"""Streaming jobs over landed live payloads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.functions.columns import ANOMALY_THRESHOLD, DEFAULT_ZONE, ntz_to_timestamp
from stratus.operators import live
from stratus.schemas import HOURLY_READING_SCHEMA, HOURLY_STATS_SCHEMA, LIVE_COLUMNS, PAYLOAD_SCHEMA
from stratus.sources import payloads

# Readings count toward an hour only if they land within this many hours after it.
LATE_LIMIT_HOURS = 24


def read_payload_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files as a stream, oldest files first."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _create_folder(rows: DataFrame, folder: str, *partitions: str) -> None:
    """Make sure that a table's folder exists, without adding rows to it."""
    rows.limit(0).write.mode("append").partitionBy(*partitions).parquet(folder)


def run_available(writer, checkpoint_dir: str, sink_dir: str | None = None):
    """Start a stream writer, process everything landed so far, and stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True)
    query = writer.start(sink_dir) if sink_dir else writer.start()
    query.awaitTermination()
    return query


def read_dates(spark: SparkSession, sink_dir: str, schema: StructType, dates: Iterable[dt.date | None]) -> DataFrame:
    """Rows of a sink that were received on the given dates; no other date's folder is opened."""
    names = ",".join(sorted("__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat() for d in set(dates)))
    reader = spark.read.schema(schema).option("basePath", sink_dir)
    try:
        return reader.parquet(f"{sink_dir}/received_date={{{names}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_new_payloads(
    stream: DataFrame, read: Callable[[DataFrame], DataFrame], sink_dir: str, checkpoint_dir: str,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    after: Callable[[list[dt.date | None], int], None] | None = None,
) -> DataFrame:
    """Append every payload that the sink does not hold yet; returns the sink's rows.

    ``read`` turns payloads into rows with ``payload_id`` and ``received_date``, at
    most one for each; ``finish`` completes the rows that are new. Payloads are dealt
    by id first, so that few large files are read by many tasks.

    Copies of a delivery share ``received_at``, so repeats can only be among the rows
    of the same dates. The sink has a folder for each date, and a batch opens only
    those of its own dates, however long the sink has been growing. Nothing is dropped
    for being late or out of order, and no state is kept in memory. A batch that is
    retried replaces its own earlier output. ``after`` is called with the dates and the
    number of each batch when its rows are written.
    """
    spark = stream.sparkSession
    dated = F.to_date("received_at").alias("received_date")
    nothing = spark.createDataFrame([], PAYLOAD_SCHEMA).select("*", dated)
    empty = finish(read(nothing)).withColumn("batch", F.lit(0).cast("long"))
    _create_folder(empty, sink_dir, "received_date", "batch")

    def append(batch: DataFrame, batch_id: int) -> None:
        dates = [r[0] for r in batch.select(dated).distinct().collect()]
        if not dates:
            return
        seen = read_dates(batch.sparkSession, sink_dir, empty.schema, dates).where(F.col("batch") != batch_id)
        # The sink grows with every batch, so its ids are shuffled and never broadcast through Spark's driver.
        fresh = read(batch.select("*", dated).repartition("payload_id")).join(seen.select("payload_id").hint("merge"), "payload_id", "left_anti")
        (
            finish(fresh.dropDuplicates(["payload_id"]))
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .hint("rebalance", "received_date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("received_date", "batch").parquet(sink_dir)
        )
        if after:
            after(dates, batch_id)

    run_available(stream.writeStream.foreachBatch(append), checkpoint_dir)
    return spark.read.schema(empty.schema).parquet(sink_dir)


def score_live_stream(
    spark: SparkSession, landing_dir: str, lookup: DataFrame, sink_dir: str, checkpoint_dir: str,
    zone: str = DEFAULT_ZONE, threshold: float = ANOMALY_THRESHOLD, files_per_trigger: int | None = None,
) -> DataFrame:
    """Score payloads as they land and append the scored rows to a Parquet sink.

    ``lookup`` is the stored baseline table; store it first so each micro-batch
    reads it instead of recomputing the history. The table is shuffled and not
    broadcast, which would send it through Spark's driver with every batch.
    Returns the sink contents.
    """
    lookup = lookup.hint("merge")

    def readings(landed: DataFrame) -> DataFrame:
        return payloads.live_readings(landed, dedupe=False).withColumn("received_date", F.to_date("received_at"))

    def score(new: DataFrame) -> DataFrame:
        return live.score_live(new, lookup, zone, threshold, keep=["received_date"])

    stream = read_payload_stream(spark, landing_dir, files_per_trigger)
    return append_new_payloads(stream, readings, sink_dir, checkpoint_dir, finish=score).select(*LIVE_COLUMNS)


def live_stream_dedup(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Land payloads into a clean table holding each delivery once; bodies are kept as sent."""
    stream = read_payload_stream(spark, landing_dir, files_per_trigger)
    return append_new_payloads(stream, lambda new: new, sink_dir, checkpoint_dir).select(*PAYLOAD_SCHEMA.names)


def live_flag_counts_stream(spark: SparkSession, scored_dir: str, counts_dir: str) -> DataFrame:
    """Running count of scored readings per station and daily flag.

    Reads the sink of :func:`score_live_stream`. Each of its batches is counted
    once and kept under its number; only the newest counted one, which may have
    been retried since, is counted again.
    """
    scored = spark.read.parquet(scored_dir).withColumn("batch", F.col("batch").cast("long"))
    counted = scored.where(F.col("daily_flag").isNotNull()).groupBy("batch", "station", "daily_flag").agg(
        F.count(F.lit(1)).alias("readings")
    )
    _create_folder(counted, counts_dir, "batch")
    stored = spark.read.schema(counted.schema).parquet(counts_dir)
    newest = stored.agg(F.max("batch")).first()[0]
    fresh = counted if newest is None else counted.where(F.col("batch") >= newest)
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(counts_dir)
    totals = spark.read.schema(counted.schema).parquet(counts_dir)
    return totals.groupBy("station", "daily_flag").agg(F.sum("readings").alias("readings"))


def hourly_stats(readings: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum temperature per station and hour.

    Payloads of the same station and reading time make one reading, with the
    temperature of the smallest payload id.
    """
    reading = readings.groupBy("station", "window_start", "time_utc").agg(
        F.min_by("temperature", "payload_id").alias("temperature")
    )
    return reading.groupBy("station", "window_start").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("mean_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    )


class HourlyStats:
    """Statistics of each hour, written once no reading for it can land any more.

    The clock is the latest landing time so far. An hour closes when the clock
    passes its limit, and is written to ``<folder>/hours`` with the batch that
    moved the clock. If a file comes out of order and brings readings for an hour
    that was closed, the hour is written again, and the newest batch counts.
    """

    def __init__(self, spark: SparkSession, folder: str, late_limit_hours: int):
        self.spark, self.folder = spark, folder
        self.open_for = dt.timedelta(hours=late_limit_hours + 1)
        self.clock: dt.datetime | None = None

    def counting(self, new: DataFrame) -> DataFrame:
        """Valid readings of payloads that landed within the limit of their hour."""
        window_start = F.date_trunc("hour", F.col("time_utc")).cast("timestamp_ntz")
        readings = payloads.live_readings(new, dedupe=False).select(
            "payload_id", "station", window_start.alias("window_start"), "time_utc", "temperature", "received_at",
            (ntz_to_timestamp(window_start) + F.lit(self.open_for)).alias("limit"), F.to_date("received_at").alias("received_date"),
        )
        return readings.where("received_at <= limit")

    def _readings(self, first: dt.datetime, last: dt.datetime) -> DataFrame:
        """Stored readings that may belong to hours with a limit between the two times."""
        start = (first - self.open_for).date() - dt.timedelta(days=1)
        dates = [start + dt.timedelta(days=i) for i in range((last.date() - start).days + 2)]
        return read_dates(self.spark, f"{self.folder}/readings", HOURLY_READING_SCHEMA, dates)

    def _clock_without(self, batch_id: int) -> dt.datetime | None:
        """The latest landing time of all batches but one."""
        stored = self.spark.read.schema(HOURLY_READING_SCHEMA).parquet(f"{self.folder}/readings").where(F.col("batch") != batch_id)
        newest = stored.agg(F.max("received_date")).first()[0]
        return newest and stored.where(F.col("received_date") == newest).agg(F.max("received_at")).first()[0]

    def close(self, dates: list[dt.date | None], batch_id: int) -> None:
        """Write the hours that a batch closes, and closed ones that it has readings for."""
        new = read_dates(self.spark, f"{self.folder}/readings", HOURLY_READING_SCHEMA, dates).where(F.col("batch") == batch_id)
        first, latest = new.agg(F.min("limit"), F.max("received_at")).first()
        if latest is None:
            return
        before = self.clock or self._clock_without(batch_id) or first
        self.clock = max(before, latest)
        closed = self._readings(min(first, before), self.clock).where(F.col("limit") < F.lit(self.clock))
        earlier = F.col("limit") < F.lit(before)
        again = closed.where(earlier).join(new.select("station", "window_start").distinct(), ["station", "window_start"], "left_semi")
        hours = hourly_stats(closed.where(~earlier).unionByName(again, allowMissingColumns=True))
        hours.write.mode("overwrite").parquet(f"{self.folder}/hours/batch={batch_id}")

    def written(self) -> DataFrame:
        """The closed hours, each as the newest batch has it."""
        rows = self.spark.read.schema(HOURLY_STATS_SCHEMA).parquet(f"{self.folder}/hours")
        newest = rows.groupBy("station", "window_start").agg(F.max_by(F.struct(*HOURLY_STATS_SCHEMA.names[2:-1]), "batch").alias("r"))
        return newest.select("station", "window_start", "r.*")

    def all_hours(self) -> DataFrame:
        """Closed hours, and those that may still change as they stand now."""
        clock = self.clock or self._clock_without(-1)
        if clock is None:
            return self.written()
        return self.written().unionByName(hourly_stats(self._readings(clock, clock).where(F.col("limit") >= F.lit(clock))))


def live_hourly_stats_stream(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
    late_limit_hours: int = LATE_LIMIT_HOURS, files_per_trigger: int | None = None,
) -> DataFrame:
    """Per station and UTC hour of reading time: count, mean, min and max temperature.

    A reading counts when it lands at most ``late_limit_hours`` after its hour
    ends, whenever its file is read. The stream keeps the readings that count in
    ``<sink_dir>/readings`` and writes each hour to ``<sink_dir>/hours`` once it
    can no longer change, see :class:`HourlyStats`. Returns these hours and the
    latest ones as they stand after all input so far.
    """
    hours = HourlyStats(spark, sink_dir, late_limit_hours)
    _create_folder(spark.createDataFrame([], HOURLY_STATS_SCHEMA), f"{sink_dir}/hours", "batch")
    stream = read_payload_stream(spark, landing_dir, files_per_trigger)
    append_new_payloads(stream, hours.counting, f"{sink_dir}/readings", checkpoint_dir, after=hours.close)
    return hours.all_hours()
