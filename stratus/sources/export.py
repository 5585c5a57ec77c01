"""CSV export of the combined daily table and its typed read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratus.schemas import COMBINED_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": "yyyy-MM-dd",
    # Blanks at the ends of a text belong to it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Replace ``path`` with CSV files (header, nulls empty, ISO times); returns rows written.

    The count is observed during the write itself, so the data is computed
    once. ``single_file`` funnels everything through one task and is meant
    only for small exports.
    """
    observation = Observation("export")
    out = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(observation.get["rows"])


def read_combined_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported combined table with its types; empty fields read as null."""
    return spark.read.schema(COMBINED_SCHEMA).options(**CSV_OPTIONS).csv(path)
