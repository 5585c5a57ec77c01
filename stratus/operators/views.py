"""Dashboard queries over the combined daily table (history and live rows).

Selections filter on the row's own year and month columns, so they prune
partitions of a stored combined table. Per-station picks use partial
aggregation (``min_by``) rather than a window over each station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import ntz_to_timestamp

DEFAULT_YEAR = 2000
ALL_MONTHS = 0


def filter_period(combined: DataFrame, year: int = DEFAULT_YEAR, month: int = ALL_MONTHS) -> DataFrame:
    """Rows of one year and, unless ``month`` is 0, one month; null parts never match."""
    cond = F.col("year") == year
    if month:
        cond = cond & (F.col("month") == month)
    return combined.where(cond)


def latest_reading(combined: DataFrame) -> DataFrame:
    """Each station's newest live reading: station, date, time_utc, value_c, daily_flag.

    Newest means greatest ``time_utc``; ties go to the greatest ``value_c``,
    then to the first ``daily_flag`` in text order with nulls last.
    """
    live = combined.where(F.col("source") == "api")
    order = F.struct(
        -F.unix_micros(ntz_to_timestamp("time_utc")),
        F.coalesce(-F.col("value_c"), F.lit(float("inf"))),
        F.col("daily_flag").isNull(),
        F.coalesce(F.col("daily_flag"), F.lit("")),
    )
    pick = F.min_by(F.struct("date", "time_utc", "value_c", "daily_flag"), order)
    return (
        live.where(F.col("time_utc").isNotNull())
        .groupBy("station")
        .agg(pick.alias("r"))
        .select("station", "r.date", "r.time_utc", "r.value_c", "r.daily_flag")
    )


def flag_counts(combined: DataFrame, year: int = DEFAULT_YEAR, month: int = ALL_MONTHS) -> DataFrame:
    """Rows per station and non-null daily flag in the period, largest count first."""
    return (
        filter_period(combined, year, month)
        .where(F.col("daily_flag").isNotNull())
        .groupBy("station", "daily_flag")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy("station", F.col("rows").desc(), "daily_flag")
    )


def available_years(combined: DataFrame) -> DataFrame:
    """Distinct non-null years, ascending."""
    return combined.select("year").where(F.col("year").isNotNull()).distinct().orderBy("year")


def temperature_series(period: DataFrame) -> DataFrame:
    """Two rows per input row, TMAX and TMIN, as (station, date, Type, Temperature); nulls kept."""
    return period.select("station", "date", "TMAX", "TMIN").unpivot(
        ["station", "date"], ["TMAX", "TMIN"], "Type", "Temperature"
    )


def precipitation_series(period: DataFrame) -> DataFrame:
    """(station, date, PRCP) of every input row, nulls kept, in the history's units."""
    return period.select("station", "date", "PRCP")
