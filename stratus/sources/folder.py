"""Loading a folder of observation files whose layouts, column types and columns differ.

Parquet files cannot be read together when their types conflict, and a column
that some files lack must come from the path of just those files. So the files
are sorted by their schema first; each group is read at once and brought into
the long layout on its own.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.columns import KEY_ELEMENTS, path_partition
from stratus.operators import normalize
from stratus.schemas import NORMALIZED_SCHEMA
from stratus.sources.archive import scale_value
from stratus.sources.observations import PARTITION_COLUMNS

#: Files written by one job share the job's id in their names, and with it their schema.
_WRITE_JOB = re.compile(r"part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})")
#: Schemas that Spark reads at a time; each takes one small task on the cluster.
_CONCURRENT_READS = 16
#: With more files than this, their footers are compared on the cluster first.
_FEW_FILES = 64
#: Files of at most so many bytes are read whole for that; Spark infers the schemas of larger ones.
_SMALL_FILE = 16 << 20
#: Where Spark keeps its own types in a footer.
_SPARK_TYPES = b"org.apache.spark.sql.parquet.row.metadata"


def parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files under ``folder`` whose names end in ``.parquet``, at any depth."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return sorted(r.path for r in files.load(folder).select("path").collect())


def _read(spark: SparkSession, files: list[str], schema: T.StructType | None = None) -> DataFrame:
    # Without recursive lookup, Spark would add the folders' partition columns to files that lack them.
    reader = spark.read.option("recursiveFileLookup", "true")
    return (reader.schema(schema) if schema else reader).parquet(*files)


def _footer_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of each file and a digest that is equal for files of equal schema."""
    for batch in batches:
        digests = []
        for content in batch.column("content"):
            footer = pq.read_metadata(pa.BufferReader(content.as_buffer()))
            schema = footer.schema.to_arrow_schema().remove_metadata().to_string(show_field_metadata=False)
            physical = [footer.schema.column(i).physical_type for i in range(len(footer.schema))]
            spark_types = (footer.metadata or {}).get(_SPARK_TYPES)
            digests.append(hashlib.sha256(f"{schema} {physical} {spark_types}".encode()).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(digests, pa.string())], ["path", "digest"])


def _sorted_by_footer(spark: SparkSession, groups: list[list[str]]) -> list[list[str]]:
    """Join groups of files whose first members have equal footers, read on the cluster; large files stay apart."""
    first = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([members[0] for members in groups])
    small = first.where(F.col("length") <= _SMALL_FILE).select("path", "content")
    digests = dict(small.mapInArrow(_footer_digests, "path string, digest string").collect())
    joined = defaultdict(list)
    for members in groups:
        joined[digests.get(members[0], members[0])].extend(members)
    return list(joined.values())


def files_by_schema(spark: SparkSession, files: list[str]) -> list[tuple[T.StructType, list[str]]]:
    """The files in groups of equal schema.

    Files of one write job are known to share it. Of many other files, one job
    compares the footers, so that Spark infers each schema once and not for each file.
    """
    jobs = defaultdict(list)
    for path in files:
        name = path.rsplit("/", 1)[-1]
        job = _WRITE_JOB.match(name)
        jobs[job[1] if job else path].append(path)
    alike = list(jobs.values())
    if len(alike) > _FEW_FILES:
        alike = _sorted_by_footer(spark, alike)
    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        schemas = list(pool.map(lambda members: _read(spark, members[:1]).schema, alike))
    groups = {}
    for schema, members in zip(schemas, alike):
        groups.setdefault(schema.json(), (schema, []))[1].extend(members)
    return list(groups.values())


def _long_rows(rows: DataFrame, example: str) -> DataFrame:
    """Rows of one schema in the long layout; columns that they lack count as null."""
    names = set(rows.columns)
    absent = {c: F.lit(None).cast("string") for c in ("station", "day", "value", "datatype") if c not in names}
    rows = rows.withColumns(absent) if absent else rows
    if "datatype" in names:
        return normalize.convert_legacy(rows).withColumn("windspeed", F.lit(None).cast("double"))
    if "element" in names:
        if "value_c" not in names:
            rows = rows.withColumn("value_c", scale_value(F.col("element"), F.col("value")))
        return normalize.long_rows(rows)
    if names & set(KEY_ELEMENTS):
        return normalize.melt_wide(rows)
    raise ValueError(f"{example} has none of the columns datatype, element, {', '.join(KEY_ELEMENTS)}")


def load_observation_folder(spark: SparkSession, folder: str, series: str | None = None) -> DataFrame:
    """All observation files of a folder as one long table in common units.

    Reads every file ending in ``.parquet`` at any depth; others are ignored. A
    file is in the long layout if it has a column ``element``, in the legacy
    layout if it has ``datatype``, and in the wide layout if it has TMAX, TMIN or
    PRCP. A year or month column that a file lacks comes from the ``year=`` and
    ``month=`` folders of its path; one that it has stays as it is, nulls
    included. ``series`` names the one station that all files belong to, for
    files that have no station column. An empty folder gives an empty table.
    """
    parts = []
    for schema, files in files_by_schema(spark, parquet_files(spark, folder)):
        path = F.col("_metadata.file_path")
        recovered = [path_partition(path, c).alias(c) for c in PARTITION_COLUMNS if c not in schema.names]
        rows = _long_rows(_read(spark, files, schema).select("*", *recovered), files[0])
        station = F.col("station").cast("string") if series is None else F.lit(series)
        parts.append(rows.withColumn("station", station).select(*NORMALIZED_SCHEMA.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], NORMALIZED_SCHEMA)
