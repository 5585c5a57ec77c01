"""The daily table: pivoted history plus appended live readings.

The pivot is the station-day summary itself (means are sums over counts), so
it needs no ``pivot`` operator and no extra shuffle beyond the summary's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.schemas import COMBINED_COLUMNS
from stratus.operators.anomaly import daily_means


def pivot_daily(days: DataFrame) -> DataFrame:
    """One row per station-date having TMAX, TMIN or PRCP, with the mean of each."""
    return (
        daily_means(days.where(F.col("key_rows") > 0))
        .select("station", "date", "year", "month", "day", "TMAX", "TMIN", "PRCP")
    )


def history_daily_rows(flagged_days: DataFrame) -> DataFrame:
    """History part of the combined table: pivot, the date's flags, wind speed.

    ``flagged_days`` is :func:`stratus.operators.anomaly.flag_days`.
    """
    return daily_means(flagged_days.where(F.col("key_rows") > 0)).select(
        "station",
        F.col("date").cast("timestamp_ntz").alias("date"),
        "year", "month", "day", "PRCP", "TMAX", "TMIN",
        "daily_flag", "monthly_flag", "windspeed",
        F.lit(None).cast("double").alias("value_c"),
        F.lit(None).cast("string").alias("element"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("timestamp_ntz").alias("time_utc"),
    )


def live_daily_rows(scored: DataFrame) -> DataFrame:
    """Live part of the combined table: one row per scored reading."""
    return scored.select(
        "station", "date", "year", "month", "day",
        F.lit(None).cast("double").alias("PRCP"),
        "TMAX",
        F.lit(None).cast("double").alias("TMIN"),
        "daily_flag", "monthly_flag", "windspeed", "value_c", "element", "source", "time_utc",
    )


def combine_daily(flagged_days: DataFrame, scored: DataFrame) -> DataFrame:
    """Pivoted, flagged history with the scored live readings appended.

    A day present in both parts appears in both.
    """
    return (
        history_daily_rows(flagged_days)
        .unionByName(live_daily_rows(scored))
        .select(*COMBINED_COLUMNS)
    )


def order_for_export(combined: DataFrame) -> DataFrame:
    """History rows by station and date, then live rows by station and reading time."""
    return combined.orderBy(
        F.col("source").isNotNull(), "station", F.coalesce("time_utc", "date"), "date"
    )
