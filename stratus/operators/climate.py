"""Climate reports over the per-station-date flags and daily means.

Inputs here hold at most one row per station and calendar date, so a window
over one station is bounded by the number of days in its record (about
27,000 for 1951-2023) however many observations the station sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.quality import HIGH_C, LOW_C

DAYS_PER_DECADE = 3652.5


def monthly_anomaly_counts(date_flags: DataFrame) -> DataFrame:
    """Days per (station, year, month, daily_flag); each date carries one flag."""
    return (
        date_flags.where(F.col("daily_flag").isNotNull())
        .groupBy("station", "year", "month", "daily_flag")
        .agg(F.count(F.lit(1)).alias("days"))
    )


def yearly_flag_counts(date_flags: DataFrame) -> DataFrame:
    """Days flagged Above / Average / Below per station and year, with the share of warm days."""
    flagged = date_flags.where(F.col("daily_flag").isNotNull())
    def count_of(flag: str) -> F.Column:
        return F.count(F.when(F.col("daily_flag") == flag, 1))

    return (
        flagged.groupBy("station", "year")
        .agg(
            count_of("Above").alias("above_days"),
            count_of("Average").alias("average_days"),
            count_of("Below").alias("below_days"),
        )
        .withColumn("flagged_days", F.col("above_days") + F.col("average_days") + F.col("below_days"))
        .withColumn("share_above", F.col("above_days") / F.col("flagged_days"))
    )


def anomaly_streaks(flagged_days: DataFrame, min_days: int = 3) -> DataFrame:
    """Maximal runs of consecutive days a station was flagged Above, or Below.

    Consecutive dates of one station and flag share ``date - row_number``; a
    date that is missing, unflagged or Average breaks the run. The window
    holds one station's flagged dates, bounded by the days in its record.
    """
    spells = flagged_days.where(F.col("daily_flag").isin("Above", "Below")).select(
        "station", "date", F.col("daily_flag").alias("flag"), "tmax_min", "tmax_max"
    )
    order = Window.partitionBy("station", "flag").orderBy("date")
    keyed = spells.withColumn("run", F.date_sub("date", F.row_number().over(order)))
    return (
        keyed.groupBy("station", "flag", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max("tmax_max").alias("high"),
            F.min("tmax_min").alias("low"),
        )
        .withColumn("days", F.datediff("end_date", "start_date") + 1)
        .where(F.col("days") >= min_days)
        .select(
            "station", "flag", "start_date", "end_date", "days",
            F.when(F.col("flag") == "Above", F.col("high")).otherwise(F.col("low")).alias("peak_tmax"),
        )
    )


def calendar_day_records(days: DataFrame) -> DataFrame:
    """Record high TMAX and record low TMIN per station and calendar day, with the earliest year set."""
    has = days.where((F.col("tmax_n") > 0) | (F.col("tmin_n") > 0))
    high_order = F.when(F.col("tmax_max").isNotNull(), F.struct(-F.col("tmax_max"), F.col("year")))
    low_order = F.when(F.col("tmin_min").isNotNull(), F.struct(F.col("tmin_min"), F.col("year")))
    return has.groupBy("station", "month", "day").agg(
        F.max("tmax_max").alias("record_high"),
        F.min_by("year", high_order).alias("record_high_year"),
        F.min("tmin_min").alias("record_low"),
        F.min_by("year", low_order).alias("record_low_year"),
    )


def monthly_climate_summary(pivot: DataFrame) -> DataFrame:
    """Mean TMAX / TMIN, total PRCP and the days each rests on, per station-month of the pivot."""
    return pivot.groupBy("station", "year", "month").agg(
        F.avg("TMAX").alias("mean_tmax"),
        F.avg("TMIN").alias("mean_tmin"),
        F.sum("PRCP").alias("total_prcp"),
        F.count("TMAX").alias("tmax_days"),
        F.count("TMIN").alias("tmin_days"),
        F.count("PRCP").alias("prcp_days"),
    )


def network_daily_flag_share(date_flags: DataFrame) -> DataFrame:
    """Per date: stations flagged, how many Above and Below, and their shares."""
    flagged = date_flags.where(F.col("daily_flag").isNotNull())
    return (
        flagged.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.count(F.when(F.col("daily_flag") == "Above", 1)).alias("above"),
            F.count(F.when(F.col("daily_flag") == "Below", 1)).alias("below"),
        )
        .withColumn("share_above", F.col("above") / F.col("stations"))
        .withColumn("share_below", F.col("below") / F.col("stations"))
    )


def anomaly_by_decade(with_baselines: DataFrame) -> DataFrame:
    """Mean departure from the calendar-day mean and share of Above rows, per station and decade."""
    return (
        with_baselines.where(F.col("daily_mean").isNotNull())
        .withColumn("decade", (F.col("year") - F.pmod(F.col("year"), F.lit(10))).cast("int"))
        .groupBy("station", "decade")
        .agg(
            F.avg(F.col("value_c") - F.col("daily_mean")).alias("mean_departure"),
            F.count(F.lit(1)).alias("n_obs"),
            F.avg(F.when(F.col("daily_flag") == "Above", 1.0).otherwise(0.0)).alias("above_share"),
        )
    )


def gap_fill_tmax(pivot: DataFrame, max_gap: int = 3) -> DataFrame:
    """Linearly interpolated TMAX for runs of at most ``max_gap`` missing days.

    Each observed day looks at the next observed day of its station (a
    window bounded by the days in the record); short gaps expand to one row
    per missing day. Nothing is extrapolated beyond the first or last day.
    """
    series = pivot.where(F.col("TMAX").isNotNull()).select("station", "date", "TMAX")
    order = Window.partitionBy("station").orderBy("date")
    pairs = series.select(
        "station",
        F.col("date").alias("before_date"),
        F.col("TMAX").alias("before_tmax"),
        F.lead("date").over(order).alias("after_date"),
        F.lead("TMAX").over(order).alias("after_tmax"),
    )
    gap = F.datediff("after_date", "before_date") - 1
    gaps = pairs.where((gap >= 1) & (gap <= max_gap))
    filled = gaps.select(
        "*",
        F.explode(F.sequence(F.date_add("before_date", 1), F.date_sub("after_date", 1))).alias("date"),
    )
    frac = F.datediff("date", "before_date") / F.datediff("after_date", "before_date")
    return filled.select(
        "station", "date",
        (F.col("before_tmax") + (F.col("after_tmax") - F.col("before_tmax")) * frac).alias("tmax_filled"),
        "before_date", "after_date",
    )


def approx_tmax_quantiles(tmax_rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of TMAX per station and calendar month.

    Greenwald-Khanna sketches bound the rank error by ``n / accuracy``; the
    sketches merge map-side, so no group is ever sorted in one task.
    """
    q = F.percentile_approx("value_c", [0.1, 0.5, 0.9], accuracy)
    return (
        tmax_rows.groupBy("station", "month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("station", "month", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def station_trend(pivot: DataFrame) -> DataFrame:
    """The warming trend of each station: the slope of its TMAX departures, in °C per decade.

    ``pivot`` holds one row per station and date; implausible maxima are left
    out. A departure is taken from the station's mean for the calendar day, so
    the seasons cancel. Columns: station, days, trend_per_decade (null for a
    single day) and std_error, the slope's ordinary standard error (null with
    fewer than three days).
    """
    calendar_day = Window.partitionBy("station", "month", "day")
    departures = pivot.where(F.col("TMAX").between(LOW_C, HIGH_C)).select(
        "station",
        (F.col("TMAX") - F.avg("TMAX").over(calendar_day)).alias("y"),
        (F.datediff("date", F.lit("1970-01-01").cast("date")) / DAYS_PER_DECADE).alias("x"),
    )
    sums = departures.groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"),
    )
    slope = F.try_divide("sxy", "sxx")
    residual = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    error = F.sqrt(F.try_divide(residual, (F.col("days") - 2) * F.col("sxx")))
    return sums.select(
        "station", "days",
        F.when(F.col("days") > 1, slope).alias("trend_per_decade"),
        F.when(F.col("days") > 2, error).alias("std_error"),
    )


def climate_indices(pivot: DataFrame) -> DataFrame:
    """Standard yearly climate indices of each station, from its daily means.

    Temperatures outside the plausible range count as missing. Precipitation
    comes in tenths of a millimetre and is reported in millimetres; a wet day has
    at least one. An index is null if its element has no value in the year.
    Spells and five-day sums stay within the year and need unbroken dates.
    ``tmax_days``, ``tmin_days`` and ``prcp_days`` tell how complete a year is.
    Years are dealt to tasks once, and windows hold at most one year of a station.
    """
    key = ["station", "year"]
    tmax, tmin = (F.when(F.round(c, 9).between(LOW_C, HIGH_C), F.round(c, 9)).alias(c.lower()) for c in ("TMAX", "TMIN"))
    rain = F.round("PRCP", 9)
    days = pivot.repartition(*key).select(*key, F.dayofyear("date").alias("day"), tmax, tmin, rain.alias("rain"), (rain >= 10).alias("wet"))

    last_five = Window.partitionBy(*key).orderBy("day").rangeBetween(-4, 0)
    of_kind = Window.partitionBy(*key, "wet")
    days = days.withColumns({
        "five_days": F.when(F.count("rain").over(last_five) == 5, F.sum("rain").over(last_five)),
        # Successive dates of one kind share the difference between date and rank.
        "spell": F.col("day") - F.row_number().over(of_kind.orderBy("day")),
    })
    days = days.withColumn("spell_days", F.count("rain").over(Window.partitionBy(*key, "wet", "spell")))

    def where_any(element: str, value: Column) -> Column:
        return F.when(F.count(element) > 0, value)

    def longest(kind: Column) -> Column:
        return where_any("rain", F.coalesce(F.max(F.when(kind, F.col("spell_days"))), F.lit(0)))

    return days.groupBy(*key).agg(
        where_any("tmin", F.count_if(F.col("tmin") < 0)).alias("frost_days"),
        where_any("tmax", F.count_if(F.col("tmax") < 0)).alias("ice_days"),
        where_any("tmax", F.count_if(F.col("tmax") > 25)).alias("summer_days"),
        where_any("tmin", F.count_if(F.col("tmin") > 20)).alias("tropical_nights"),
        F.max("tmax").alias("highest_tmax"),
        F.min("tmin").alias("lowest_tmin"),
        (F.max("rain") / 10).alias("wettest_day_mm"),
        (F.max("five_days") / 10).alias("wettest_5days_mm"),
        longest(~F.col("wet")).alias("dry_spell"),
        longest(F.col("wet")).alias("wet_spell"),
        F.count("tmax").alias("tmax_days"),
        F.count("tmin").alias("tmin_days"),
        F.count("rain").alias("prcp_days"),
    )
