"""Column expressions shared by the operators; all are native Spark SQL expressions."""

from stratus.functions.columns import (
    ANOMALY_THRESHOLD,
    DEFAULT_ZONE,
    KEY_ELEMENTS,
    SCALED_ELEMENTS,
    anomaly_flag,
    calendar_date,
    clean_double,
    days_in_month,
    int_part,
    lenient_int,
    localize_utc,
    ntz_epoch_seconds,
    ntz_to_timestamp,
    path_partition,
    strict_int,
    strip_whitespace,
)

__all__ = [
    "ANOMALY_THRESHOLD",
    "DEFAULT_ZONE",
    "KEY_ELEMENTS",
    "SCALED_ELEMENTS",
    "anomaly_flag",
    "calendar_date",
    "clean_double",
    "days_in_month",
    "int_part",
    "lenient_int",
    "localize_utc",
    "ntz_epoch_seconds",
    "ntz_to_timestamp",
    "path_partition",
    "strict_int",
    "strip_whitespace",
]
