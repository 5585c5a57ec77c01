"""Data-quality checks and duplicate reports on the valid history.

Checks return ``(check, observed, passed)`` rows. Station-level counts come
from the per-(station, date) summary, so they cost one aggregation over the
history, partially aggregated before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import SCALED_ELEMENTS

DEFAULT_REQUIRED = ("station", "date", "element", "value_c", "daily_flag", "monthly_flag")
DEFAULT_START = dt.date(1951, 1, 1)
DEFAULT_END = dt.date(2023, 12, 31)
# Physically plausible air temperatures in degrees Celsius.
LOW_C = -90.0
HIGH_C = 60.0


def _check_row(check: F.Column, observed: F.Column, passed: F.Column) -> list[F.Column]:
    return [
        check.alias("check"),
        observed.cast("long").alias("observed"),
        passed.alias("passed"),
    ]


def history_summary(flagged_days: DataFrame) -> DataFrame:
    """The flagged history as one row per station and date that stands for ``n_rows`` rows.

    All rows of a date share its flags, and none lacks an element or a value, so
    counts over the history are sums over this summary.
    """
    filled = [F.lit(True).alias(c) for c in ("element", "value_c")]
    return flagged_days.select("station", "date", *filled, "daily_flag", "monthly_flag", "n_rows")


def check_row_count(rows: DataFrame, min_rows: int = 1, weight: str | None = None) -> DataFrame:
    """One row: the number of rows and whether it reaches ``min_rows``.

    ``weight`` names a column that says how many rows each row stands for.
    """
    n = F.coalesce(F.sum(weight), F.lit(0)) if weight else F.count(F.lit(1))
    return rows.agg(*_check_row(F.lit("row_count"), n, n >= min_rows))


def check_columns(rows: DataFrame, required: tuple[str, ...] = DEFAULT_REQUIRED, weight: str | None = None) -> DataFrame:
    """One row per required column: its non-null count, passing when present and not all null.

    ``weight`` names a column that says how many rows each row stands for.
    """
    present = [c for c in required if c in rows.columns]
    stands_for = F.col(weight) if weight else F.lit(1)
    counts = rows.agg(
        *[F.coalesce(F.sum(F.when(F.col(c).isNotNull(), stands_for)), F.lit(0)).alias(f"c{i}") for i, c in enumerate(present)],
        F.lit(0).alias("_none"),
    )
    entries = []
    for c in required:
        observed = F.col(f"c{present.index(c)}") if c in present else F.lit(0).cast("long")
        entries.append(
            F.struct(*_check_row(F.lit(f"column:{c}"), observed, F.lit(c in present) & (observed > 0)))
        )
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def check_date_range(
    days: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Per station: rows dated outside [start, end], and days missing inside its span.

    ``days`` is the station-day summary; a day counts as present when the
    station has any valid row on it.
    """
    out_of_range = F.sum(
        F.when((F.col("date") < F.lit(start)) | (F.col("date") > F.lit(end)), F.col("n_rows")).otherwise(0)
    )
    span = F.datediff(F.max("date"), F.min("date")) + 1
    stats = days.groupBy("station").agg(
        out_of_range.alias("out_of_range"), (span - F.count(F.lit(1))).alias("missing")
    )
    rows = F.array(
        F.struct(F.lit("dates_out_of_range").alias("check"), F.col("out_of_range").cast("long").alias("observed")),
        F.struct(F.lit("missing_days").alias("check"), F.col("missing").cast("long").alias("observed")),
    )
    return stats.select("station", F.explode(rows).alias("r")).select(
        "station", "r.check", "r.observed", (F.col("r.observed") == 0).alias("passed")
    )


def _out_of_range(low: float, high: float) -> F.Column:
    return F.col("element").isin(*SCALED_ELEMENTS) & (
        (F.col("value_c") < low) | (F.col("value_c") > high)
    )


def _inverted_days(days: DataFrame) -> DataFrame:
    tmax = F.col("tmax_sum") / F.col("tmax_n")
    tmin = F.col("tmin_sum") / F.col("tmin_n")
    return days.where((F.col("tmax_n") > 0) & (F.col("tmin_n") > 0) & (tmin > tmax))


def check_temperature_range(
    valid: DataFrame, days: DataFrame, low: float = LOW_C, high: float = HIGH_C
) -> DataFrame:
    """Rows with implausible temperatures, and station-dates whose mean TMIN exceeds mean TMAX."""
    a = valid.agg(
        *_check_row(F.lit("temperature_out_of_range"), F.count(F.when(_out_of_range(low, high), 1)), F.lit(True))
    )
    b = _inverted_days(days).agg(
        *_check_row(F.lit("tmin_above_tmax"), F.count(F.lit(1)), F.lit(True))
    )
    return a.unionByName(b).withColumn("passed", F.col("observed") == 0)


def implausible_observations(
    valid: DataFrame, days: DataFrame, low: float = LOW_C, high: float = HIGH_C
) -> DataFrame:
    """Valid rows that are out of range, or TMAX/TMIN rows of a station-date with TMIN above TMAX."""
    inverted = _inverted_days(days).select("station", "date", F.lit(True).alias("inverted"))
    candidates = valid.where(F.col("element").isin(*SCALED_ELEMENTS))
    joined = candidates.join(inverted, ["station", "date"], "left")
    reason = (
        F.when(_out_of_range(low, high), F.lit("out_of_range"))
        .when(F.col("inverted") & F.col("element").isin("TMAX", "TMIN"), F.lit("tmin_above_tmax"))
    )
    return joined.select("station", "date", "element", "value_c", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def _copies(valid: DataFrame) -> DataFrame:
    return valid.groupBy("station", "date", "element").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value_c").alias("distinct_values"),
        F.min("value_c").alias("min_value"),
        F.max("value_c").alias("max_value"),
    )


def deduplicate_observations(valid: DataFrame) -> DataFrame:
    """One row per (station, date, element): smallest value, copies and distinct values."""
    return _copies(valid).select(
        "station", "date", "element",
        F.col("min_value").alias("value_c"),
        F.col("copies").alias("n_copies"),
        F.col("distinct_values").alias("n_values"),
    )


def duplicate_observation_report(valid: DataFrame) -> DataFrame:
    """Keys seen more than once, with their value spread and whether the copies disagree."""
    return _copies(valid).where(F.col("copies") > 1).select(
        "station", "date", "element", "copies", "distinct_values", "min_value", "max_value",
        (F.col("distinct_values") > 1).alias("conflicting"),
    )


def element_coverage(valid: DataFrame) -> DataFrame:
    """Per (station, element): first and last date, days observed and share of the span covered."""
    per_day = valid.select("station", "element", "date").distinct()
    return (
        per_day.groupBy("station", "element")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.lit(1)).alias("days"),
        )
        .withColumn("span_days", (F.datediff("last_date", "first_date") + 1).cast("long"))
        .withColumn("coverage", F.col("days") / F.col("span_days"))
    )


def missing_day_report(days: DataFrame) -> DataFrame:
    """Per station-month with any history: calendar days, days with TMAX, days missing TMAX."""
    from stratus.functions.columns import days_in_month

    return (
        days.groupBy("station", "year", "month")
        .agg(F.count(F.when(F.col("tmax_n") > 0, 1)).alias("tmax_days"))
        .select(
            "station", "year", "month",
            days_in_month("year", "month").alias("days_in_month"),
            "tmax_days",
        )
        .withColumn("missing_tmax", F.col("days_in_month") - F.col("tmax_days"))
    )


def union_checks(*frames: DataFrame) -> DataFrame:
    """Stack check results, adding a null station to global checks."""
    shaped = [
        f if "station" in f.columns else f.select(F.lit(None).cast("string").alias("station"), "*")
        for f in frames
    ]
    return reduce(
        lambda a, b: a.unionByName(b),
        [f.select("station", "check", "observed", "passed") for f in shaped],
    )
