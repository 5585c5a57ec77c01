"""Ingest of raw station text files: line numbers, values in real units with their flags, quarantine."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.columns import calendar_date, strict_int
from stratus.sources.archive import (
    DAYS_PER_RECORD,
    ELEMENT_SLICE,
    FIRST_VALUE_POS,
    MONTH_SLICE,
    SLOT_WIDTH,
    STATION_SLICE,
    VALUE_WIDTH,
    YEAR_SLICE,
    day_value,
    reject_reason,
    write_partitioned,
)
from stratus.workspace import fresh_dir

#: What the archive's whole numbers are divided by to give °C, mm and m/s; other elements stay as they are.
DIVISORS = {"TMAX": 10, "TMIN": 10, "TAVG": 10, "PRCP": 10, "AWND": 10}
FLAGS = ("measurement_flag", "quality_flag", "source_flag")
VALUE_SCHEMA = (
    "file_name string, line_no int, station string, date date, element string, value int, amount double, "
    "measurement_flag string, quality_flag string, source_flag string"
)
REJECT_SCHEMA = "file_name string, line_no int, line string, reason string"


def _relative(path: Column, folder: str) -> Column:
    """A file's path below ``folder``. Spark gives paths as URLs."""
    below = "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).strip("/") + "/"
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.instr(decoded, below) + F.lit(len(below)))


def numbered_lines(spark: SparkSession, folder: str, pattern: str = "*.dly") -> DataFrame:
    """All lines of the text files under ``folder``: ``file_name``, ``line_no`` from 1, ``line``.

    ``file_name`` is the path below ``folder``. Spark splits large files over
    tasks, so a line's number is its place in its block plus the number of lines
    in the blocks before. Lines get ascending ids as they are read, which are
    consecutive within a block; only one row for each block is sorted. The lines
    are written once to the shared checkpoint folder, because another read could
    split the files elsewhere.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder)
    staged = fresh_dir(spark, "station-lines")
    text.select(
        _relative(F.col("_metadata.file_path"), folder).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    ).write.parquet(staged)
    lines = spark.read.schema("file_name string, block long, id long, line string").parquet(staged)
    blocks = lines.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first") + 1
    shifts = blocks.select("file_name", "block", shift.alias("shift"))
    return lines.join(shifts, ["file_name", "block"]).select("file_name", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line")


def _flag(line: Column, day: int, place: int) -> Column:
    flag = F.substring(line, FIRST_VALUE_POS + SLOT_WIDTH * (day - 1) + VALUE_WIDTH + place, 1)
    return F.when(F.trim(flag) != "", flag)


def station_values(lines: DataFrame, divisors: dict[str, int] = DIVISORS) -> DataFrame:
    """One row for each value on a real calendar date, with its amount in real units and its three flags.

    ``amount`` is the raw ``value`` divided by the element's entry in
    ``divisors``, or by 1. Values with a quality flag are kept.
    """
    line = F.col("line")
    days = F.array(
        *[
            F.struct(day_value(line, d).alias("value"), *[_flag(line, d, i).alias(name) for i, name in enumerate(FLAGS)])
            for d in range(1, DAYS_PER_RECORD + 1)
        ]
    )
    rows = lines.select(
        "file_name",
        "line_no",
        F.substring(line, *STATION_SLICE).alias("station"),
        strict_int(F.substring(line, *YEAR_SLICE)).alias("year"),
        strict_int(F.substring(line, *MONTH_SLICE)).alias("month"),
        F.substring(line, *ELEMENT_SLICE).alias("element"),
        F.posexplode(days).alias("slot", "day"),
    )
    by_element = F.lit(1)
    for element, divisor in divisors.items():
        by_element = F.when(F.col("element") == element, divisor).otherwise(by_element)
    return rows.select(
        "file_name", "line_no", "station", calendar_date("year", "month", F.col("slot") + 1).alias("date"), "element",
        "day.value", (F.col("day.value") / by_element).alias("amount"), *[f"day.{name}" for name in FLAGS],
    ).where("value IS NOT NULL AND date IS NOT NULL")


def ingest_station_files(
    spark: SparkSession, folder: str, output: str, divisors: dict[str, int] = DIVISORS, pattern: str = "*.dly"
) -> DataFrame:
    """Ingest all station files under ``folder``; returns the values.

    Writes ``<output>/values``, partitioned by year and month, and
    ``<output>/rejects``, the lines that cannot give a complete month record,
    with file name, line number and reason. Both are replaced.
    """
    lines = numbered_lines(spark, folder, pattern).withColumn("reason", reject_reason(F.col("line")))
    lines.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{output}/rejects")
    values = station_values(lines.where("reason IS NULL"), divisors)
    write_partitioned(values.select("*", F.year("date").alias("year"), F.month("date").alias("month")), f"{output}/values")
    return spark.read.schema(f"{VALUE_SCHEMA}, year int, month int").parquet(f"{output}/values").drop("year", "month")


def read_rejects(spark: SparkSession, output: str) -> DataFrame:
    """The quarantined lines of an ingest."""
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{output}/rejects")
