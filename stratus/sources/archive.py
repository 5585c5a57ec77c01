"""Fixed-width station archive lines: decoding, quarantine and partitioned output.

A line holds one station, month and element: station in characters 1-11,
year in 12-15, month in 16-17, element in 18-21, then 31 day slots of 8
characters each whose first 5 hold the value (``-9999`` when missing) and
whose last 3 hold flags, which are ignored. Decoding is a projection of
``substring`` expressions, so it runs inside generated code with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import SCALED_ELEMENTS, strict_int
from stratus.schemas import LONG_COLUMNS

# Layout of a fixed-width line (one-based start, width).
STATION_SLICE = (1, 11)
YEAR_SLICE = (12, 4)
MONTH_SLICE = (16, 2)
ELEMENT_SLICE = (18, 4)
FIRST_VALUE_POS = 22
SLOT_WIDTH = 8
VALUE_WIDTH = 5
DAYS_PER_RECORD = 31
MISSING_VALUE = -9999
# The day-31 value ends at this character; shorter lines are truncated.
FULL_LINE_LENGTH = FIRST_VALUE_POS + SLOT_WIDTH * (DAYS_PER_RECORD - 1) + VALUE_WIDTH - 1


def _slice(line: Column, spec: tuple[int, int]) -> Column:
    return F.substring(line, spec[0], spec[1])


def day_value(line: Column, day: int) -> Column:
    """The integer value of day slot ``day`` (1-31); missing, blank or junk gives null."""
    raw = F.substring(line, FIRST_VALUE_POS + SLOT_WIDTH * (day - 1), VALUE_WIDTH)
    v = strict_int(raw)
    return F.when(v != MISSING_VALUE, v)


def decode_month_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One month record per line: station, year, month, element and 31 day values.

    Other columns of ``lines`` are kept in front. Year and month that are not
    integers become null instead of failing the job.
    """
    line = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    return lines.select(
        *keep,
        _slice(line, STATION_SLICE).alias("station"),
        strict_int(_slice(line, YEAR_SLICE)).alias("year"),
        strict_int(_slice(line, MONTH_SLICE)).alias("month"),
        _slice(line, ELEMENT_SLICE).alias("element"),
        F.array(*[day_value(line, d) for d in range(1, DAYS_PER_RECORD + 1)]).alias("values"),
    )


def scale_value(element: Column, value: Column) -> Column:
    """``value_c``: tenths of a degree become degrees for TMAX, TMIN and TAVG."""
    v = value.cast("double")
    return F.when(element.isin(*SCALED_ELEMENTS), v / 10.0).otherwise(v)


def explode_days(records: DataFrame) -> DataFrame:
    """Exactly 31 long rows per month record, day = slot position, nulls kept."""
    return records.select(
        "station", "year", "month",
        F.posexplode("values").alias("pos", "value"),
        "element",
    ).select(
        "station", "year", "month",
        (F.col("pos") + 1).alias("day"),
        "element", "value",
        scale_value(F.col("element"), F.col("value")).alias("value_c"),
    )


def decode_archive(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Archive lines to long observation rows (31 per line, repeats kept)."""
    return explode_days(decode_month_records(lines, line_col)).select(*LONG_COLUMNS)


def reject_reason(line: Column) -> Column:
    """First reason a line cannot give a complete month record, else null.

    Checked in order: blank, short (the day-31 value is cut off, ignoring one
    trailing carriage return), bad_year, bad_month (not 1-12), bad_element
    (not four upper-case letters or digits).
    """
    length = F.length(line) - F.when(F.endswith(line, F.lit("\r")), 1).otherwise(0)
    month = strict_int(_slice(line, MONTH_SLICE))
    return (
        F.when(line.rlike(r"^\s*$"), F.lit("blank"))
        .when(length < FULL_LINE_LENGTH, F.lit("short"))
        .when(strict_int(_slice(line, YEAR_SLICE)).isNull(), F.lit("bad_year"))
        .when(month.isNull() | ~month.between(1, 12), F.lit("bad_month"))
        .when(~_slice(line, ELEMENT_SLICE).rlike("^[A-Z0-9]{4}$"), F.lit("bad_element"))
    )


def archive_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that fail a completeness test, with the first failing reason."""
    return lines.select(
        "file_name", "line_no", "line", reject_reason(F.col("line")).alias("reason")
    ).where(F.col("reason").isNotNull())


def write_partitioned(
    df: DataFrame, path: str, partition_cols: tuple[str, ...] = ("year", "month"),
    mode: str = "overwrite",
) -> None:
    """Write Parquet partitioned by ``partition_cols``.

    A rebalance on the partition columns gives each folder a few well-sized
    files; adaptive execution splits a hot year-month across several tasks
    instead of funnelling it into one.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode(mode)
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned_long(spark: SparkSession, path: str) -> DataFrame:
    """Read a long table written by :func:`write_partitioned`, columns in table order."""
    from stratus.schemas import LONG_SCHEMA

    return spark.read.schema(LONG_SCHEMA).parquet(path).select(*LONG_COLUMNS)
