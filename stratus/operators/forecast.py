"""Short-range forecasts from the station history.

* :func:`forecast_daily_tmax` predicts the daily maximum temperature for the
  days after a station's last observation as climatology plus a damped
  persistence of the last departure: ``clim(d) + phi**h * a_last``. ``phi`` is
  the station's lag-one autocorrelation of daily departures, fitted by least
  squares through the origin and clipped to [0, 1); a station that never
  departs from its climatology has none.
* :func:`predict_anomaly_flag` predicts the next day's daily flag from the
  station's empirical flag-to-flag transition frequencies (a first-order
  Markov chain with add-one smoothing).

Both pair each day with the next by an equi-join on (station, date + 1), so
no window spans a station, and reduce to per-station aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.quality import HIGH_C, LOW_C

FLAGS = ("Above", "Average", "Below")
DEFAULT_HORIZON = 7
#: Forecasts are judged on dates from here on and fitted on those before.
DEFAULT_CUTOFF = dt.date(2014, 1, 1)


def _departures(pivot: DataFrame, lookup: DataFrame) -> DataFrame:
    return (
        pivot.where(F.col("TMAX").isNotNull())
        .select("station", "date", "month", "day", "TMAX")
        .join(lookup, ["station", "month", "day"], "left")
        .select(
            "station", "date", "TMAX",
            (F.col("TMAX") - F.coalesce("daily_mean", "monthly_mean")).alias("departure"),
        )
        .where(F.col("departure").isNotNull())
    )


def persistence(departures: DataFrame) -> DataFrame:
    """Per station: lag-one autocorrelation ``phi`` of daily departures, in [0, 1)."""
    today = departures.select("station", "date", F.col("departure").alias("a0"))
    tomorrow = departures.select(
        "station", F.date_sub("date", 1).alias("date"), F.col("departure").alias("a1")
    )
    pairs = today.join(tomorrow, ["station", "date"])
    phi = F.try_divide(F.sum(F.col("a0") * F.col("a1")), F.sum(F.col("a0") * F.col("a0")))
    return pairs.groupBy("station").agg(
        F.least(F.greatest(F.coalesce(phi, F.lit(0.0)), F.lit(0.0)), F.lit(0.99)).alias("phi"),
        F.count(F.lit(1)).alias("pairs"),
    )


def forecast_daily_tmax(
    pivot: DataFrame, lookup: DataFrame, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """TMAX forecasts for the ``horizon`` days after each station's last observed TMAX.

    Columns: station, issue_date (last observed day), target_date, lead_days,
    last_tmax, climatology, phi, tmax_forecast.
    """
    deps = _departures(pivot, lookup)
    last = deps.groupBy("station").agg(
        F.max_by(F.struct("date", "TMAX", "departure"), "date").alias("last")
    )
    targets = last.select(
        "station",
        F.col("last.date").alias("issue_date"),
        F.col("last.TMAX").alias("last_tmax"),
        F.col("last.departure").alias("last_departure"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lead_days"),
    ).withColumn("target_date", F.date_add("issue_date", F.col("lead_days")))
    climatology = lookup.select(
        "station", "month", "day", F.coalesce("daily_mean", "monthly_mean").alias("climatology")
    )
    keyed = targets.withColumn("month", F.month("target_date")).withColumn(
        "day", F.dayofmonth("target_date")
    )
    return (
        keyed.join(climatology, ["station", "month", "day"], "left")
        .join(persistence(deps).select("station", "phi"), "station", "left")
        .withColumn("phi", F.coalesce("phi", F.lit(0.0)))
        .select(
            "station", "issue_date", "target_date", "lead_days", "last_tmax", "climatology", "phi",
            (F.col("climatology") + F.pow("phi", F.col("lead_days")) * F.col("last_departure")).alias(
                "tmax_forecast"
            ),
        )
    )


def transition_counts(date_flags: DataFrame) -> DataFrame:
    """Per station: how often each daily flag was followed the next day by each flag."""
    today = date_flags.where(F.col("daily_flag").isNotNull()).select(
        "station", "date", F.col("daily_flag").alias("from_flag")
    )
    tomorrow = date_flags.where(F.col("daily_flag").isNotNull()).select(
        "station", F.date_sub("date", 1).alias("date"), F.col("daily_flag").alias("to_flag")
    )
    return (
        today.join(tomorrow, ["station", "date"])
        .groupBy("station", "from_flag", "to_flag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def predict_anomaly_flag(date_flags: DataFrame) -> DataFrame:
    """The most likely daily flag for the day after each station's last flagged day.

    Columns: station, last_date, last_flag, target_date, predicted_flag,
    p_above, p_average, p_below (smoothed transition probabilities from the
    last flag; ties go to Average, then Above).
    """
    counts = transition_counts(date_flags)
    last = (
        date_flags.where(F.col("daily_flag").isNotNull())
        .groupBy("station")
        .agg(F.max_by(F.struct("date", "daily_flag"), "date").alias("last"))
        .select("station", F.col("last.date").alias("last_date"), F.col("last.daily_flag").alias("last_flag"))
    )
    from_last = last.join(
        counts.withColumnRenamed("from_flag", "last_flag"), ["station", "last_flag"], "left"
    )
    n_of = {f: F.sum(F.when(F.col("to_flag") == f, F.col("n")).otherwise(0)) for f in FLAGS}
    probs = from_last.groupBy("station", "last_date", "last_flag").agg(
        *[n_of[f].alias(f"n_{f.lower()}") for f in FLAGS]
    )
    total = sum(F.col(f"n_{f.lower()}") for f in FLAGS) + len(FLAGS)
    p = {f: (F.col(f"n_{f.lower()}") + 1) / total for f in FLAGS}
    best = (
        F.when((p["Average"] >= p["Above"]) & (p["Average"] >= p["Below"]), F.lit("Average"))
        .when(p["Above"] >= p["Below"], F.lit("Above"))
        .otherwise(F.lit("Below"))
    )
    return probs.select(
        "station", "last_date", "last_flag",
        F.date_add("last_date", 1).alias("target_date"),
        best.alias("predicted_flag"),
        p["Above"].alias("p_above"),
        p["Average"].alias("p_average"),
        p["Below"].alias("p_below"),
    )


def forecast_skill_report(pivot: DataFrame, cutoff: dt.date, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Held-out error of the TMAX forecast beside climatology and persistence.

    Climatology and ``phi`` come from dates before ``cutoff`` only. Each later
    date with a TMAX issues forecasts for the ``horizon`` days after it, judged
    where the target has a TMAX and its calendar day a climatology. An issue
    date without a climatology of its own counts as no departure. Columns:
    station, lead_days, cases, mae_model, mae_climatology, mae_persistence.
    """
    days = pivot.where(F.col("TMAX").between(LOW_C, HIGH_C)).select("station", "date", "month", "day", "TMAX")
    training = days.where(F.col("date") < F.lit(cutoff))
    climatology = training.groupBy("station", "month", "day").agg(F.avg("TMAX").alias("mean"))
    fitted = training.join(climatology, ["station", "month", "day"]).select(
        "station", "date", (F.col("TMAX") - F.col("mean")).alias("departure")
    )
    held_out = days.where(F.col("date") >= F.lit(cutoff)).join(climatology, ["station", "month", "day"], "left")
    issued = held_out.select(
        "station",
        F.col("TMAX").alias("last_tmax"),
        F.coalesce(F.col("TMAX") - F.col("mean"), F.lit(0.0)).alias("last_departure"),
        F.col("date").alias("issue_date"),
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("lead_days"),
    ).withColumn("date", F.date_add("issue_date", F.col("lead_days")))
    targets = held_out.where(F.col("mean").isNotNull()).select("station", "date", "TMAX", "mean")
    cases = issued.join(targets, ["station", "date"]).join(persistence(fitted).select("station", "phi"), "station", "left")
    model = F.col("mean") + F.pow(F.coalesce("phi", F.lit(0.0)), F.col("lead_days")) * F.col("last_departure")
    return cases.groupBy("station", "lead_days").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg(F.abs(F.col("TMAX") - model)).alias("mae_model"),
        F.avg(F.abs(F.col("TMAX") - F.col("mean"))).alias("mae_climatology"),
        F.avg(F.abs(F.col("TMAX") - F.col("last_tmax"))).alias("mae_persistence"),
    )
