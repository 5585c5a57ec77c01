"""Scoring live readings against the history baselines, and reports on live deliveries.

Readings are de-duplicated by payload id before anything else, and every
grouping below is keyed by (station, reading time) or (station, hour/month),
never by station alone, so the station that sends a tenth of all payloads is
spread over many keys; all aggregates are partial (map-side) aggregates.
"""

from __future__ import annotations

import zoneinfo
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import (
    ANOMALY_THRESHOLD,
    DEFAULT_ZONE,
    anomaly_flag,
    localize_utc,
    ntz_epoch_seconds,
    strip_whitespace,
)
from stratus.schemas import LIVE_COLUMNS
from stratus.sources.payloads import decode_live_payloads, shape_live_rows


def score_live(
    readings: DataFrame, lookup: DataFrame, zone: Column | str = DEFAULT_ZONE,
    threshold: float = ANOMALY_THRESHOLD, keep: Sequence[str] = (),
) -> DataFrame:
    """Flag each live reading against its station's baselines for its local calendar day.

    ``readings`` come from :func:`stratus.sources.payloads.live_readings`;
    ``lookup`` from :func:`stratus.operators.anomaly.baseline_lookup`. Live
    readings never enter the baselines. A missing baseline gives a null flag.
    Columns of the readings named in ``keep`` follow the usual ones.
    """
    live = shape_live_rows(readings, zone, keep)
    return (
        live.join(lookup, ["station", "month", "day"], "left")
        .withColumn("daily_flag", anomaly_flag("value_c", "daily_mean", threshold))
        .withColumn("monthly_flag", anomaly_flag("value_c", "monthly_mean", threshold))
        .select(*LIVE_COLUMNS, *keep)
    )


def valid_zone_names(spark: SparkSession) -> DataFrame:
    """The IANA time-zone names known to the Python time-zone database (a few hundred rows)."""
    names = sorted(zoneinfo.available_timezones())
    if not names:
        raise RuntimeError("No time-zone database found; install the tzdata package where the Spark driver runs")
    return spark.createDataFrame([(n,) for n in names], "zone string")


def station_zones(stations: DataFrame, zones: DataFrame, default: str = DEFAULT_ZONE) -> DataFrame:
    """Each station's trimmed time zone, or ``default`` when it is null, blank or unknown.

    ``zones`` is the fixed list of valid zone names, bounded by the size of the
    time-zone database, so it is broadcast.
    """
    cleaned = stations.select("station", strip_whitespace("timezone").alias("zone_raw"))
    return cleaned.join(
        F.broadcast(zones.select(F.col("zone").alias("zone_raw"), F.lit(True).alias("known"))),
        "zone_raw", "left",
    ).select(
        "station",
        F.when(F.col("known"), F.col("zone_raw")).otherwise(F.lit(default)).alias("zone"),
    )


def score_live_station_zones(
    readings: DataFrame, zones_by_station: DataFrame, lookup: DataFrame,
    default: str = DEFAULT_ZONE, threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Like :func:`score_live`, but localised in each station's own zone.

    Columns: payload_id, station, zone, time_utc, date, year, month, day,
    value_c, windspeed, daily_flag, monthly_flag.
    """
    with_zone = readings.join(zones_by_station, "station", "left").withColumn(
        "zone", F.coalesce(F.col("zone"), F.lit(default))
    )
    live = _shape_with_zone(with_zone)
    return (
        live.join(lookup, ["station", "month", "day"], "left")
        .select(
            "payload_id", "station", "zone", "time_utc", "date", "year", "month", "day",
            "value_c", "windspeed",
            anomaly_flag("value_c", "daily_mean", threshold).alias("daily_flag"),
            anomaly_flag("value_c", "monthly_mean", threshold).alias("monthly_flag"),
        )
    )


def _shape_with_zone(readings: DataFrame) -> DataFrame:
    local = F.convert_timezone(F.lit("UTC"), F.col("zone"), F.col("time_utc"))
    return readings.select(
        "payload_id", "station", "zone", "time_utc",
        local.alias("date"),
        F.year(local).alias("year"),
        F.month(local).alias("month"),
        F.dayofmonth(local).alias("day"),
        F.col("temperature").alias("value_c"),
        "windspeed",
    )


def live_readings_distinct(readings: DataFrame) -> DataFrame:
    """One row per (station, reading time): the smallest payload id's values and delivery span."""
    return readings.groupBy("station", "time_utc").agg(
        F.min_by("temperature", "payload_id").alias("temperature"),
        F.min_by("windspeed", "payload_id").alias("windspeed"),
        F.count(F.lit(1)).alias("payloads"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def live_daily_extremes(
    readings: DataFrame, lookup: DataFrame, zone: str = DEFAULT_ZONE, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Live days as the history has them: the greatest and least temperature of each station and local date.

    The day's maximum is judged against the baselines of daily maxima, unlike
    single readings, most of which lie below them. ``readings`` counts the
    day's reading times, however often each was polled, and ``hours`` the UTC
    clock hours with a reading, so that hardly covered days can be told apart.
    """
    days = (
        live_readings_distinct(readings)
        .groupBy("station", localize_utc("time_utc", zone).cast("date").alias("date"))
        .agg(
            F.max("temperature").alias("TMAX"),
            F.min("temperature").alias("TMIN"),
            F.count(F.lit(1)).alias("readings"),
            F.count_distinct(F.date_trunc("hour", F.col("time_utc"))).alias("hours"),
        )
        .withColumns({"month": F.month("date"), "day": F.dayofmonth("date")})
    )
    return days.join(lookup, ["station", "month", "day"], "left").select(
        "station", "date", "TMAX", "TMIN", "readings", "hours",
        anomaly_flag("TMAX", "daily_mean", threshold).alias("daily_flag"),
        anomaly_flag("TMAX", "monthly_mean", threshold).alias("monthly_flag"),
    )


def live_anomaly_alerts(scored: DataFrame) -> DataFrame:
    """One alert per (station, reading time) whose daily flag is Above or Below.

    Values come from the flagged payload with the smallest id; ``payloads``
    counts the flagged payloads (``scored`` holds one row per payload id).
    """
    flagged = scored.where(F.col("daily_flag").isin("Above", "Below"))
    first = F.min_by(
        F.struct("date", "value_c", "daily_flag", "monthly_flag"), F.col("payload_id")
    )
    return (
        flagged.groupBy("station", "time_utc")
        .agg(first.alias("r"), F.count(F.lit(1)).alias("payloads"))
        .select(
            "station", "time_utc", "r.date", "r.value_c", "r.daily_flag", "r.monthly_flag",
            "payloads",
        )
    )


def live_departure_by_hour(scored: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean departure of live readings from the calendar-day mean, by station and local hour."""
    with_mean = scored.join(
        lookup.select("station", "month", "day", "daily_mean"), ["station", "month", "day"]
    ).where(F.col("daily_mean").isNotNull())
    return (
        with_mean.groupBy("station", F.hour("date").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(F.col("value_c") - F.col("daily_mean")).alias("mean_departure"),
            F.avg(F.when(F.col("daily_flag") == "Below", 1.0).otherwise(0.0)).alias("below_share"),
        )
    )


def late_delivery_report(readings: DataFrame) -> DataFrame:
    """How late payloads land after their reading time, per station and month of the reading."""
    lag_micros = F.unix_micros("received_at") - ntz_epoch_seconds("time_utc") * 1_000_000
    lag = F.floor(lag_micros / 1_000_000).cast("long")
    return (
        readings.select("station", F.month("time_utc").alias("month"), lag.alias("lag"))
        .groupBy("station", "month")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count(F.when(F.col("lag") > 3600, 1)).alias("late_1h"),
            F.count(F.when(F.col("lag") > 86400, 1)).alias("late_1d"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def reading_payload_conflicts(payloads: DataFrame) -> DataFrame:
    """(station, time text) groups whose payloads disagree on temperature or wind speed.

    Copies of a payload share station and time, so they meet in their group and
    count once there. The few payloads of a group are compared as small sets,
    which takes one shuffle and holds each row once. The rows compress so well that
    Spark would join most partitions into a few tasks with many groups each, so the
    number of partitions is fixed to the configured one.
    """
    partitions = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    decoded = decode_live_payloads(payloads).where(F.col("station").isNotNull() & F.col("time").isNotNull())
    # Adding zero makes -0.0 and 0.0 the same value.
    values = {"payloads": F.col("payload_id"), "temperatures": F.col("temperature") + F.lit(0.0), "windspeeds": F.col("windspeed") + F.lit(0.0)}
    return (
        decoded.select("station", "time", *[v.alias(name) for name, v in values.items()])
        .repartition(partitions, "station", "time")
        .groupBy("station", "time")
        .agg(*[F.size(F.collect_set(name)).cast("long").alias(name) for name in values])
        .where((F.col("temperatures") > 1) | (F.col("windspeeds") > 1))
    )


def approx_distinct_readings(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reading times per station (HyperLogLog++), exact payload count.

    ``readings`` hold one row per payload id, so the payload count is a plain count.
    """
    return readings.groupBy("station").agg(
        F.approx_count_distinct("time_utc", rsd).alias("approx_readings"),
        F.count(F.lit(1)).alias("payloads"),
    )
