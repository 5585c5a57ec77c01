"""Landed responses of the live current-weather service.

Each payload's JSON body is parsed once with a fixed schema. Fields that are
missing, null or of the wrong JSON type (a temperature sent as text, say)
come out null, so a bad response never fails a job; it either yields no
reading or lands in the quarantine with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.columns import DEFAULT_ZONE, clean_double, localize_utc
from stratus.schemas import CURRENT_WEATHER_SCHEMA

# A reading time: UTC wall clock on minutes, optional seconds, no zone or offset.
READING_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"


def _items(body: Column) -> Column:
    """``body`` parsed as the first of two list items.

    Spark's parser ignores what follows the first JSON value. So the second item
    holds the body's length: text behind the object then breaks the list or moves it.
    Numbers must be JSON numbers: text such as ``"Infinity"`` is none.
    """
    length = F.length(body)
    listed = F.concat(F.lit("["), body, F.lit(',{"_length":'), length, F.lit("}]"))
    item = T.StructType([*CURRENT_WEATHER_SCHEMA.fields, T.StructField("_length", T.IntegerType())])
    return F.from_json(listed, T.ArrayType(item), {"allowNonNumericNumbers": "false"})


def _parse(body: Column, items: Column | None = None) -> tuple[Column, Column]:
    """Whether ``body`` is one complete JSON object, and its ``current_weather`` struct.

    ``items`` is a column that already holds the parsed list.
    """
    items = _items(body) if items is None else items
    complete = F.coalesce((F.size(items) == 2) & (F.get(items, 1)["_length"] == F.length(body)), F.lit(False))
    return complete, F.when(complete, F.get(items, 0)["current_weather"])


def parse_current_weather(body: Column) -> Column:
    """The ``current_weather`` struct of a JSON body; null unless the body is one complete JSON object."""
    return _parse(body)[1]


def decode_live_payloads(payloads: DataFrame) -> DataFrame:
    """Typed current-weather fields of every landed payload, without validation.

    One row per input row, repeats included. Numbers come out typed, anything
    else null; ``time`` is the text as sent.
    """
    # Spark computes a row's generated column once, but may repeat a plain one for each field and filter.
    parsed = payloads.select("*", F.explode(F.array(_items(F.col("body")))).alias("_items"))
    cw = _parse(F.col("body"), F.col("_items"))[1]
    return parsed.select(
        "payload_id", "station", "received_at",
        cw.getField("time").alias("time"),
        clean_double(cw.getField("temperature")).alias("temperature"),
        clean_double(cw.getField("windspeed")).alias("windspeed"),
        clean_double(cw.getField("winddirection")).try_cast("int").alias("winddirection"),
        clean_double(cw.getField("weathercode")).try_cast("int").alias("weathercode"),
        clean_double(cw.getField("is_day")).try_cast("int").alias("is_day"),
    )


def reading_time(time_text: Column) -> Column:
    """The UTC reading time as TIMESTAMP_NTZ when the text has the expected form, else null."""
    return F.when(time_text.rlike(READING_TIME_PATTERN), time_text.try_cast("timestamp_ntz"))


def live_readings(payloads: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid readings, one per distinct payload id.

    Columns: payload_id, station, received_at, time_utc, temperature, windspeed.
    The body is parsed before the de-duplication so only the few parsed fields
    are shuffled, and the shuffle is keyed by payload id, which spreads a hot
    station evenly.
    """
    decoded = decode_live_payloads(payloads)
    readings = decoded.select(
        "payload_id", "station", "received_at",
        reading_time(F.col("time")).alias("time_utc"),
        "temperature", "windspeed",
    ).where(F.col("time_utc").isNotNull() & F.col("temperature").isNotNull())
    return readings.dropDuplicates(["payload_id"]) if dedupe else readings


def shape_live_rows(readings: DataFrame, zone: Column | str = DEFAULT_ZONE, keep: Sequence[str] = ()) -> DataFrame:
    """Live rows in the combined-table shape, local date parts from ``zone``, then the columns to ``keep``."""
    local = localize_utc(F.col("time_utc"), zone)
    return readings.select(
        "payload_id", "station", "time_utc",
        local.alias("date"),
        F.year(local).alias("year"),
        F.month(local).alias("month"),
        F.dayofmonth(local).alias("day"),
        F.col("temperature").alias("value_c"),
        F.col("temperature").alias("TMAX"),
        "windspeed",
        F.lit("TMAX").alias("element"),
        F.lit("api").alias("source"),
        *keep,
    )


def reject_reason(body: Column) -> Column:
    """First reason a payload yields no reading, else null.

    bad_json: not a complete JSON object; no_current_weather: no
    ``current_weather`` object; no_time: time missing or null; bad_time: time
    not ``YYYY-MM-DDTHH:MM[:SS]`` without zone; no_temperature: temperature
    missing, null or not a JSON number.
    """
    complete, cw = _parse(body)
    time_text = cw.getField("time")
    return (
        F.when(~complete, F.lit("bad_json"))
        .when(cw.isNull(), F.lit("no_current_weather"))
        .when(time_text.isNull(), F.lit("no_time"))
        .when(reading_time(time_text).isNull(), F.lit("bad_time"))
        .when(clean_double(cw.getField("temperature")).isNull(), F.lit("no_temperature"))
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no reading, one per distinct id, with the first reason."""
    return (
        payloads.select("payload_id", "station", "received_at", reject_reason(F.col("body")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["payload_id"])
    )
