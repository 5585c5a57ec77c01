"""Streaming ingest of landed archive lines into the partitioned long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.schemas import ARCHIVE_LINE_SCHEMA
from stratus.sources.archive import decode_archive, read_partitioned_long
from stratus.streaming.live import run_available


def stream_ingest_archive(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Decode landed archive lines as they arrive and append Parquet partitioned by year and month.

    Decoding is stateless. Each micro-batch is regrouped by year and month, so
    it adds one file to each month that it touches;
    the file sink's commit log makes a restart resume exactly where it stopped.
    """
    reader = spark.readStream.schema(ARCHIVE_LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    long = decode_archive(reader.parquet(landing_dir)).repartition("year", "month")
    writer = long.writeStream.format("parquet").outputMode("append").partitionBy("year", "month")
    run_available(writer, checkpoint_dir, sink_dir)
    return read_partitioned_long(spark, sink_dir)
