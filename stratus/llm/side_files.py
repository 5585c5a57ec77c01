"""Tables written to the shared folder, and files of lookup arrays that every executor maps into memory."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from stratus.workspace import fresh_dir


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each job when it ends, not when the driver next collects garbage.

    Meant for jobs whose results are written: nothing reads their shuffle files again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(table: DataFrame) -> DataFrame:
    """The table, written and read back: like a checkpoint, but compressed."""
    folder = fresh_dir(table.sparkSession, "tables")
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def distribute(spark: SparkSession, name: str, parts: Iterable[bytes]) -> None:
    """Write a file to the shared folder, part by part, and have Spark copy it to every executor.

    ``name`` must be new for new contents; a file that was distributed before is not written again.
    """
    sc = spark.sparkContext
    if name in {os.path.basename(x) for x in sc.listFiles}:
        return
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{fresh_dir(spark, 'side-files')}/{name}")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    for part in parts:
        out.write(bytearray(part))
    out.close()
    sc.addFile(target.toString())


def local_copy(name: str) -> str:
    """Path of a distributed file on this executor."""
    return SparkFiles.get(name)
