"""Merging newly landed archive lines into a year/month partitioned long table.

A record key is (station, year, month, element). Every record in the batch
replaces all rows of that key; other rows stay as they are. Only the
year-month partitions the batch touches are rewritten: the new content of
those partitions is staged beside the table first (so the table is never read
and overwritten by the same job) and then swapped in with dynamic partition
overwrite. Re-running with the same batch gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import LONG_COLUMNS, LONG_SCHEMA
from stratus.sources.archive import decode_month_records, explode_days

RECORD_KEY = ["station", "year", "month", "element"]


def latest_records(lines: DataFrame) -> DataFrame:
    """One month record per key: the line with the greatest (file_name, line_no).

    Lines without a year or month cannot be placed and are left out. Exact
    repeats of a line (same file and line number) count once.
    """
    records = decode_month_records(lines).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    return records.groupBy(*RECORD_KEY).agg(
        F.max_by("values", F.struct("file_name", "line_no")).alias("values")
    )


def change_report(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """What :func:`upsert_archive_months` would change: one row per record that is new or has changed days.

    ``existing`` is the long table. ``is_new``: it has no row of the record.
    ``days_added``, ``days_removed`` and ``days_changed`` compare the raw
    ``value`` of each day before and after; a day has a value where that is not
    null. Where the table repeats a day, any other value counts as a change. A
    batch that is already merged gives no rows.

    Both sides are stacked and grouped by record and day, so rows shuffle once
    and no record's days are joined with each other.
    """
    batch = latest_records(lines)
    after = explode_days(batch).select(*RECORD_KEY, "day", F.lit(True).alias("landed"), "value")
    touched = existing.join(batch.select(*RECORD_KEY), RECORD_KEY, "left_semi")
    before = touched.select(*RECORD_KEY, "day", F.lit(False).alias("landed"), "value")
    old, new = F.when(~F.col("landed"), F.col("value")), F.when(F.col("landed"), F.col("value"))
    days = after.unionByName(before).groupBy(*RECORD_KEY, "day").agg(
        F.bool_or(~F.col("landed")).alias("known"), F.min(old).alias("least"), F.max(old).alias("greatest"), F.max(new).alias("new")
    )
    was, is_now = F.col("least").isNotNull(), F.col("new").isNotNull()
    differs = was & is_now & ((F.col("least") != F.col("new")) | (F.col("greatest") != F.col("new")))
    return (
        days.groupBy(*RECORD_KEY)
        .agg(
            (~F.bool_or("known")).alias("is_new"),
            F.count_if(is_now & ~was).alias("days_added"),
            F.count_if(was & ~is_now).alias("days_removed"),
            F.count_if(differs).alias("days_changed"),
        )
        .where("is_new OR days_added + days_removed + days_changed > 0")
    )


def upsert_archive_months(spark: SparkSession, lines: DataFrame, table_path: str) -> None:
    """Replace the records contained in ``lines`` inside the table at ``table_path``.

    New content is staged in the folder ``<table_path>-merges`` beside the table.
    If a merge stops while partitions are swapped, the next one finishes it first.
    """
    merges = f"{table_path.rstrip('/')}-merges"
    last = _finish_earlier(spark, merges, table_path)
    batch = latest_records(lines)
    touched = batch.select("year", "month").distinct()
    existing = spark.read.schema(LONG_SCHEMA).parquet(table_path)
    kept = (
        existing.join(touched, ["year", "month"], "left_semi")
        .join(batch.select(*RECORD_KEY), RECORD_KEY, "left_anti")
        .select(*LONG_COLUMNS)
    )
    replacement = kept.unionByName(explode_days(batch).select(*LONG_COLUMNS))
    number = last + 1
    replacement.write.mode("overwrite").parquet(f"{merges}/{number}")
    _note(spark, merges, number, swapped=False)
    _swap_in(spark, merges, number, table_path)


def _note(spark: SparkSession, merges: str, number: int, swapped: bool) -> None:
    spark.createDataFrame([(number, swapped)], "number int, swapped boolean").coalesce(1).write.mode("append").parquet(f"{merges}/log")


def _swap_in(spark: SparkSession, merges: str, number: int, table_path: str) -> None:
    """Put the new content of the touched partitions in place; doing it again changes nothing."""
    (
        spark.read.schema(LONG_SCHEMA).parquet(f"{merges}/{number}")
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month")
        .parquet(table_path)
    )
    _note(spark, merges, number, swapped=True)


def _finish_earlier(spark: SparkSession, merges: str, table_path: str) -> int:
    """Finish a merge that was staged but stopped before it was in place; returns the last merge's number."""
    spark.createDataFrame([], "number int, swapped boolean").write.mode("ignore").parquet(f"{merges}/log")
    last = spark.read.parquet(f"{merges}/log").orderBy(F.desc("number"), F.desc("swapped")).first()
    if last and not last.swapped:
        _swap_in(spark, merges, last.number, table_path)
    return last.number if last else 0
