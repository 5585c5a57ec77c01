"""Screening daily temperatures for sensor and copying faults.

One impossible value spoils the mean of its calendar day, so baselines for
publication should come from screened values. A series is one station and
element with one value for each date. The rows are dealt to tasks by series
once; all checks then run within that one exchange, over windows bounded by the
days in a station's record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.quality import HIGH_C, LOW_C

SERIES = ["station", "element"]
#: Days that a month needs before its equality with another month counts as copying.
COPIED_DAYS = 20
#: Successive equal values that show a stuck sensor.
STUCK_DAYS = 20
#: Degrees by which a spike stands out from both neighbouring dates.
SPIKE_C = 25.0
#: Standard deviations from the calendar month's mean that make an outlier.
OUTLIER_DEVIATIONS = 5.0


def daily_temperatures(days: DataFrame) -> DataFrame:
    """The smallest TMAX and TMIN value of each station and date, one row for each; from the station-day summary."""
    values = F.array(*[F.struct(F.lit(e).alias("element"), F.col(c).alias("value_c")) for e, c in (("TMAX", "tmax_min"), ("TMIN", "tmin_min"))])
    return days.select("station", "date", F.inline(values)).where("value_c IS NOT NULL")


def _fail(rows: DataFrame, reason: str, failed: Column) -> DataFrame:
    """Give ``reason`` to the failing rows that passed all earlier checks."""
    return rows.withColumn("reason", F.when(F.col("reason").isNull() & failed, F.lit(reason)).otherwise(F.col("reason")))


def _mark_copied_months(rows: DataFrame) -> DataFrame:
    """Fail months whose days and values all equal those of another month of the series."""
    passed = F.col("reason").isNull()
    day = F.struct(F.dayofmonth("date").alias("day"), "value_c")
    months = rows.groupBy(*SERIES, F.trunc("date", "month").alias("month")).agg(
        F.array_sort(F.collect_list(F.when(passed, day))).alias("values"),
        F.collect_list(F.struct("date", "value_c", "reason")).alias("rows"),
    )
    equal = F.count(F.lit(1)).over(Window.partitionBy(*SERIES, "values"))
    marked = months.withColumn("copied", (F.size("values") >= COPIED_DAYS) & (equal > 1))
    return _fail(marked.select(*SERIES, "copied", F.inline("rows")), "copied_month", F.col("copied")).drop("copied")


def screen_temperatures(temperatures: DataFrame) -> DataFrame:
    """Every row of ``station``, ``date``, ``element``, ``value_c`` with the ``reason`` it fails for, or null.

    The checks run in this order, each over the rows that passed the earlier ones:

    * ``range``: physically impossible;
    * ``copied_month``: the month has at least 20 values, and another month of
      the series has the same values on the same days; both fail;
    * ``stuck``: one of 20 or more successive equal values, missing dates skipped;
    * ``spike``: more than 25 °C above, or below, the values of both adjacent dates;
    * ``outlier``: more than 5 standard deviations from the mean of the series in
      that calendar month.

    The input needs one row for each station, date and element.
    """
    value = F.col("value_c")
    rows = temperatures.select(*SERIES, "date", "value_c", F.lit(None).cast("string").alias("reason")).repartition(*SERIES)
    rows = _mark_copied_months(_fail(rows, "range", ~value.between(LOW_C, HIGH_C)))

    # Rows that failed already form partitions of their own, so windows over passing rows do not see them.
    passing = Window.partitionBy(*SERIES, F.col("reason").isNull())
    by_date = passing.orderBy("date")
    changed = F.coalesce((value != F.lag("value_c").over(by_date)).cast("int"), F.lit(0))
    rows = rows.withColumn("changed", changed).withColumn("run", F.sum("changed").over(by_date))
    equal = F.count(F.lit(1)).over(Window.partitionBy(*SERIES, F.col("reason").isNull(), "run"))
    rows = _fail(rows.withColumn("equal", equal), "stuck", F.col("equal") >= STUCK_DAYS).drop("changed", "run", "equal")

    def rise(neighbour, days: int) -> Column:
        adjacent = F.datediff("date", neighbour("date").over(by_date)) == days
        return F.when(adjacent, F.round(value - neighbour("value_c").over(by_date), 9))

    rows = rows.withColumns({"before": rise(F.lag, 1), "after": rise(F.lead, -1)})
    spike = (F.least("before", "after") > SPIKE_C) | (F.greatest("before", "after") < -SPIKE_C)
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    rows = _fail(rows, "spike", both & spike).drop("before", "after")

    month = Window.partitionBy(*SERIES, F.col("reason").isNull(), F.month("date"))
    rows = rows.withColumns({"mean": F.avg("value_c").over(month), "deviation": F.stddev_samp("value_c").over(month)})
    far = F.round(F.abs(value - F.col("mean")) - OUTLIER_DEVIATIONS * F.col("deviation"), 9) > 0
    return _fail(rows, "outlier", F.coalesce(far, F.lit(False))).select("station", "date", "element", "value_c", "reason")


def screened_days(screened: DataFrame) -> DataFrame:
    """The passing TMAX values in the shape from which baselines are made."""
    return screened.where("reason IS NULL AND element = 'TMAX'").select(
        "station", F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.col("value_c").alias("tmax_sum"), F.lit(1).alias("tmax_n"),
    )
