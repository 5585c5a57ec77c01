"""Turning the long, legacy and wide layouts into one long table in common units.

All three branches are narrow projections and filters over their own scans,
stacked with a union; nothing here shuffles except the per-file partition
recovery done when the layouts are loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import (
    KEY_ELEMENTS,
    SCALED_ELEMENTS,
    clean_double,
    int_part,
)
from stratus.schemas import NORMALIZED_COLUMNS


def fahrenheit_tenths_to_celsius(value: F.Column) -> F.Column:
    """Tenths of a degree Fahrenheit to degrees Celsius."""
    return (value / 10.0 - 32.0) * 5.0 / 9.0


def convert_legacy(legacy: DataFrame, convert_all: bool = False) -> DataFrame:
    """Legacy rows to long rows: numeric date parts, element from datatype, values in °C.

    Rows need a datatype and a value. Temperatures (TMAX, TMIN, TAVG) are
    converted from tenths of °F; other elements pass through unchanged unless
    ``convert_all`` is set.
    """
    value = clean_double(F.col("value"))
    converted = fahrenheit_tenths_to_celsius(value)
    value_c = converted if convert_all else F.when(
        F.col("datatype").isin(*SCALED_ELEMENTS), converted
    ).otherwise(value)
    types = dict(legacy.dtypes)
    return legacy.where(F.col("datatype").isNotNull() & value.isNotNull()).select(
        "station",
        int_part(types, "year").alias("year"),
        int_part(types, "month").alias("month"),
        int_part(types, "day").alias("day"),
        F.col("datatype").alias("element"),
        value_c.alias("value_c"),
    )


def melt_wide(wide: DataFrame, elements: tuple[str, ...] = KEY_ELEMENTS) -> DataFrame:
    """One long row per present (non-null, non-NaN) element value of each wide row.

    Values are already in common units and pass through unchanged; wind speed
    is carried along.
    """
    present = [e for e in elements if e in wide.columns]
    ids = ["station", "year", "month", "day", "windspeed"]
    types = dict(wide.dtypes)
    base = wide.select(
        "station",
        int_part(types, "year").alias("year"),
        int_part(types, "month").alias("month"),
        int_part(types, "day").alias("day"),
        (clean_double("windspeed") if "windspeed" in wide.columns else F.lit(None).cast("double")).alias("windspeed"),
        *[clean_double(e).alias(e) for e in present],
    )
    if not present:
        return base.where(F.lit(False)).select(
            "station", "year", "month", "day", F.lit(None).cast("string").alias("element"),
            F.lit(None).cast("double").alias("value_c"), "windspeed",
        )
    melted = base.unpivot(ids, present, "element", "value_c")
    return melted.where(F.col("value_c").isNotNull()).select(
        "station", "year", "month", "day", F.upper("element").alias("element"), "value_c", "windspeed"
    )


def long_rows(long: DataFrame) -> DataFrame:
    """Rows of the long layout that carry an element and a value."""
    value_c = clean_double("value_c")
    types = dict(long.dtypes)
    return long.where(F.col("element").isNotNull() & value_c.isNotNull()).select(
        "station",
        int_part(types, "year").alias("year"),
        int_part(types, "month").alias("month"),
        int_part(types, "day").alias("day"),
        "element",
        value_c.alias("value_c"),
        F.lit(None).cast("double").alias("windspeed"),
    )


def normalize_layouts(long: DataFrame, legacy: DataFrame, wide: DataFrame) -> DataFrame:
    """One long table (station, date parts, element, value_c, windspeed) from all layouts.

    Every surviving row is kept, repeats included; element text is unchanged.
    """
    legacy_rows = convert_legacy(legacy).withColumn("windspeed", F.lit(None).cast("double"))
    return (
        long_rows(long).select(*NORMALIZED_COLUMNS)
        .unionByName(legacy_rows.select(*NORMALIZED_COLUMNS))
        .unionByName(melt_wide(wide).select(*NORMALIZED_COLUMNS))
    )
