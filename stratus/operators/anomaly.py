"""Valid observations, station-day summaries, calendar baselines and anomaly flags.

The flags of a station-date come from its TMAX reading compared with the
station's mean TMAX for that calendar day (all years) and for that calendar
month. Everything is computed from a per-(station, date) summary:

* ``station_days`` aggregates the valid rows once per station and date, with
  map-side partial aggregation, so the shuffle carries one row per
  station-date per task instead of every observation;
* baselines re-aggregate that summary to (station, month, day) and
  (station, month), which are at most 372 rows per station;
* flags are the summary joined to the baselines, and row-level output joins
  the flags back on (station, date).

No window spans a whole station, so a station holding a large share of the
rows never lands in one task; the joins are equi-joins that adaptive
execution can broadcast when small or split when skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import (
    ANOMALY_THRESHOLD,
    KEY_ELEMENTS,
    anomaly_flag,
    calendar_date,
)
from stratus.schemas import FLAGGED_COLUMNS

BASELINE_ELEMENT = "TMAX"
MAX_DAYS_IN_MONTH = 31


def dated(normalized: DataFrame) -> DataFrame:
    """Normalised rows with their ``date``, which is null unless every field is present and the date is real."""
    required = ["station", "year", "month", "day", "element", "value_c"]
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])
    return normalized.withColumn("date", F.when(present, calendar_date("year", "month", "day")))


def valid_observations(normalized: DataFrame) -> DataFrame:
    """Rows with every field present and a real calendar date, with ``date`` added."""
    return dated(normalized).where(F.col("date").isNotNull()).select(
        "station", "date", "year", "month", "day", "element", "value_c", "windspeed"
    )


def _element_value(element: str) -> F.Column:
    return F.when(F.col("element") == element, F.col("value_c"))


def station_days(valid: DataFrame) -> DataFrame:
    """One row per (station, date) summarising its valid observations.

    Columns: station, date, year, month, day; ``n_rows`` (all elements) and
    ``key_rows`` (TMAX, TMIN, PRCP rows); per element the sum, count and
    extremes needed downstream (``tmax_sum``, ``tmax_n``, ``tmax_min``,
    ``tmax_max``, ``tmin_sum``, ``tmin_n``, ``tmin_min``, ``prcp_sum``,
    ``prcp_n``); ``windspeed``, the largest wind speed among key-element rows.
    """
    tmax, tmin, prcp = _element_value("TMAX"), _element_value("TMIN"), _element_value("PRCP")
    key = F.col("element").isin(*KEY_ELEMENTS)
    return (
        valid.groupBy("station", "date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(key, 1)).alias("key_rows"),
            F.sum(tmax).alias("tmax_sum"),
            F.count(tmax).alias("tmax_n"),
            F.min(tmax).alias("tmax_min"),
            F.max(tmax).alias("tmax_max"),
            F.sum(tmin).alias("tmin_sum"),
            F.count(tmin).alias("tmin_n"),
            F.min(tmin).alias("tmin_min"),
            F.sum(prcp).alias("prcp_sum"),
            F.count(prcp).alias("prcp_n"),
            F.max(F.when(key, F.col("windspeed"))).alias("windspeed"),
        )
        .select(
            "station", "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            "n_rows", "key_rows", "tmax_sum", "tmax_n", "tmax_min", "tmax_max",
            "tmin_sum", "tmin_n", "tmin_min", "prcp_sum", "prcp_n", "windspeed",
        )
    )


def merge_days(parts: DataFrame) -> DataFrame:
    """One summary of each (station, date) from summaries of different rows, all made by :func:`station_days`."""
    merge = {"windspeed": F.max, "tmax_max": F.max, "tmax_min": F.min, "tmin_min": F.min}
    key = ["station", "date", "year", "month", "day"]
    summed = [
        "n_rows", "key_rows", "tmax_sum", "tmax_n", "tmax_min", "tmax_max", "tmin_sum", "tmin_n", "tmin_min",
        "prcp_sum", "prcp_n", "windspeed",
    ]
    return parts.groupBy(*key).agg(*[merge.get(c, F.sum)(c).alias(c) for c in summed])


def daily_means(days: DataFrame) -> DataFrame:
    """Mean TMAX, TMIN and PRCP of each station-date (null when the element is absent)."""
    return days.select(
        "*",
        (F.col("tmax_sum") / F.col("tmax_n")).alias("TMAX"),
        (F.col("tmin_sum") / F.col("tmin_n")).alias("TMIN"),
        (F.col("prcp_sum") / F.col("prcp_n")).alias("PRCP"),
    )


def _baseline_sums(days: DataFrame) -> DataFrame:
    return (
        days.where(F.col("tmax_n") > 0)
        .groupBy("station", "month", "day")
        .agg(F.sum("tmax_sum").alias("sum_value"), F.sum("tmax_n").alias("n_obs"))
    )


def daily_baseline(days: DataFrame) -> DataFrame:
    """Mean TMAX per station and calendar day over all years; 29 February is its own day.

    Columns: station, month, day, daily_mean, n_obs (TMAX rows counted, repeats included).
    """
    return _baseline_sums(days).select(
        "station", "month", "day",
        (F.col("sum_value") / F.col("n_obs")).alias("daily_mean"),
        "n_obs",
    )


def monthly_baseline(days: DataFrame) -> DataFrame:
    """Mean TMAX per station and calendar month over all rows (not a mean of daily means).

    Columns: station, month, monthly_mean, n_obs. Re-aggregates the calendar-day
    sums, so the observations are read once for both baselines.
    """
    return (
        _baseline_sums(days)
        .groupBy("station", "month")
        .agg(F.sum("sum_value").alias("sum_value"), F.sum("n_obs").alias("n_obs"))
        .select(
            "station", "month",
            (F.col("sum_value") / F.col("n_obs")).alias("monthly_mean"),
            "n_obs",
        )
    )


def baseline_lookup(days: DataFrame) -> DataFrame:
    """Both baselines of the station-day summary, joined by :func:`join_baselines`."""
    return join_baselines(daily_baseline(days), monthly_baseline(days))


def join_baselines(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Both baselines keyed by (station, month, day) for every day slot of a month with TMAX.

    A day without its own calendar-day mean still carries the monthly mean, so
    one equi-join gives a row both lookups. Size: at most 12 x 31 rows per station.
    """
    slots = monthly.select(
        "station", "month", "monthly_mean",
        F.explode(F.sequence(F.lit(1), F.lit(MAX_DAYS_IN_MONTH))).alias("day"),
    )
    means = daily.select("station", "month", "day", "daily_mean")
    return slots.join(means, ["station", "month", "day"], "left").select(
        "station", "month", "day", "daily_mean", "monthly_mean"
    )


def flag_days(days: DataFrame, lookup: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """The station-day summary with both means and both flags of each date.

    The date's reference value is its smallest TMAX, judged against the
    calendar-day and calendar-month means; dates without TMAX get null flags.
    """
    return days.join(lookup, ["station", "month", "day"], "left").select(
        *days.columns, "daily_mean", "monthly_mean",
        anomaly_flag("tmax_min", "daily_mean", threshold).alias("daily_flag"),
        anomaly_flag("tmax_min", "monthly_mean", threshold).alias("monthly_flag"),
    )


def date_flags(flagged_days: DataFrame) -> DataFrame:
    """Flags of every station-date with a TMAX row.

    Columns: station, date, year, month, day, tmax (the judged value),
    daily_mean, monthly_mean, daily_flag, monthly_flag.
    """
    return flagged_days.where(F.col("tmax_n") > 0).select(
        "station", "date", "year", "month", "day", F.col("tmax_min").alias("tmax"),
        "daily_mean", "monthly_mean", "daily_flag", "monthly_flag",
    )


def flag_history(valid: DataFrame, flags: DataFrame) -> DataFrame:
    """Every valid row with its station-date's two flags (null without a TMAX row)."""
    return valid.join(
        flags.select("station", "date", "daily_flag", "monthly_flag"),
        ["station", "date"],
        "left",
    ).select(*FLAGGED_COLUMNS)


def with_baselines(
    valid: DataFrame, lookup: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Each valid TMAX row with both means and flags judging its own value."""
    return (
        valid.where(F.col("element") == BASELINE_ELEMENT)
        .select("station", "date", "month", "day", "value_c", "year")
        .join(lookup, ["station", "month", "day"], "left")
        .select(
            "station", "date", "value_c", "daily_mean", "monthly_mean",
            anomaly_flag("value_c", "daily_mean", threshold).alias("daily_flag"),
            anomaly_flag("value_c", "monthly_mean", threshold).alias("monthly_flag"),
            "year",
        )
    )
