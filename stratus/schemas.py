"""Schemas and column lists of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Long observation table, as decoded from the archive or written by an ingest.
LONG_COLUMNS = ["station", "year", "month", "day", "element", "value", "value_c"]
LONG_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("value_c", T.DoubleType()),
    ]
)

# One normalised observation in common units.
NORMALIZED_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("element", T.StringType()),
        T.StructField("value_c", T.DoubleType()),
        T.StructField("windspeed", T.DoubleType()),
    ]
)
NORMALIZED_COLUMNS = NORMALIZED_SCHEMA.fieldNames()

# Valid observations with their station-date anomaly flags.
FLAGGED_COLUMNS = [
    "station", "date", "year", "month", "day", "element", "value_c", "windspeed",
    "daily_flag", "monthly_flag",
]

# Scored live readings.
LIVE_COLUMNS = [
    "payload_id", "station", "time_utc", "date", "year", "month", "day", "value_c",
    "TMAX", "windspeed", "element", "source", "daily_flag", "monthly_flag",
]

# The combined daily table: pivoted history plus live readings.
COMBINED_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("PRCP", T.DoubleType()),
        T.StructField("TMAX", T.DoubleType()),
        T.StructField("TMIN", T.DoubleType()),
        T.StructField("daily_flag", T.StringType()),
        T.StructField("monthly_flag", T.StringType()),
        T.StructField("windspeed", T.DoubleType()),
        T.StructField("value_c", T.DoubleType()),
        T.StructField("element", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("time_utc", T.TimestampNTZType()),
    ]
)
COMBINED_COLUMNS = COMBINED_SCHEMA.fieldNames()

# The current-weather object of a live payload. Numeric fields are typed so
# that text such as "12.5" does not pass as a number.
CURRENT_WEATHER_SCHEMA = T.StructType(
    [
        T.StructField(
            "current_weather",
            T.StructType(
                [
                    T.StructField("time", T.StringType()),
                    T.StructField("temperature", T.DoubleType()),
                    T.StructField("windspeed", T.DoubleType()),
                    T.StructField("winddirection", T.DoubleType()),
                    T.StructField("weathercode", T.DoubleType()),
                    T.StructField("is_day", T.DoubleType()),
                ]
            ),
        )
    ]
)

# Landed live payloads and archive lines, for streaming reads of landing folders.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
ARCHIVE_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Live readings kept for hourly statistics, and the statistics, as streams write them.
HOURLY_READING_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("time_utc", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("limit", T.TimestampType()),
        T.StructField("received_date", T.DateType()),
        T.StructField("batch", T.LongType()),
    ]
)
HOURLY_STATS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("readings", T.LongType()),
        T.StructField("mean_temp", T.DoubleType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("batch", T.LongType()),
    ]
)
