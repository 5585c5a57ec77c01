"""Loading the three landed observation layouts, with partition recovery.

Observation files were landed under ``.../year=Y/month=M/`` folders, but many
files lack the ``year`` / ``month`` columns or hold only nulls in them. A
file's own values win; only a file whose column is null in every row takes
the value of its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import int_part, path_partition
from stratus.sources.tables import read_table

PARTITION_COLUMNS = ("year", "month")


def recover_partitions(
    df: DataFrame, cols: tuple[str, ...] = PARTITION_COLUMNS, path_col: str = "source_path"
) -> DataFrame:
    """Fill ``cols`` from the ``name=value`` folders of each row's file when the file lacks them.

    For each file (``path_col``) and column: if the column is null in every row
    of the file, it takes the integer after ``name=`` in the path, or null when
    there is none. Otherwise the file's own values stay, nulls included.

    The statistics are a partially aggregated count per file, read from ``cols``
    alone. Adaptive execution broadcasts them when they are small and splits a
    hot file's rows otherwise.
    """
    present = [c for c in cols if c in df.columns]
    out = df
    for c in cols:
        if c not in df.columns:
            out = out.withColumn(c, path_partition(F.col(path_col), c))
    if not present:
        return out

    types = dict(df.dtypes)
    stats = df.groupBy(path_col).agg(*[F.count(c).alias(f"_filled_{c}") for c in present])
    joined = out.join(stats, path_col, "left")
    for c in present:
        from_path = path_partition(F.col(path_col), c).cast(types[c])
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.when(F.col(f"_filled_{c}") == 0, from_path)))
    return joined.select(*out.columns)


def load_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long layout (``obs_long``) with year and month recovered."""
    return recover_partitions(read_table(spark, tables_dir, "obs_long"))


UNION_COLUMNS = [
    ("layout", "string"), ("station", "string"), ("year", "int"), ("month", "int"),
    ("day", "int"), ("element", "string"), ("value", "double"), ("value_c", "double"),
    ("datatype", "string"), ("TMAX", "double"), ("TMIN", "double"), ("PRCP", "double"),
    ("windspeed", "double"), ("source_path", "string"),
]


def _conform(df: DataFrame, layout: str) -> DataFrame:
    cols = []
    for name, dtype in UNION_COLUMNS:
        if name == "layout":
            cols.append(F.lit(layout).alias(name))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def union_sources(long: DataFrame, legacy: DataFrame, wide: DataFrame) -> DataFrame:
    """Stack the three layouts by column name, absent columns as typed nulls.

    Legacy date parts are parsed leniently (``'7.0'`` gives 7, junk gives
    null); nothing is filtered or converted otherwise.
    """
    types = dict(legacy.dtypes)
    legacy_parsed = legacy.withColumns({c: int_part(types, c) for c in ("year", "month", "day")})
    return (
        _conform(long, "long")
        .unionByName(_conform(legacy_parsed, "legacy"))
        .unionByName(_conform(wide, "wide"))
    )
