"""Tokenised corpora as Parquet files of token-id lists.

The ids of a document are one list value. Files hold documents in ascending id
order; ids are dictionary-encoded (about two bytes a token before compression),
counts and starts are small columns of their own, and row groups and pages are
kept small. With the page indexes that the Parquet writer adds, a reader can
fetch the tokens of a few documents, or the metadata of all, without reading
the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.text import map_batches
from stratus.llm.tokens import word_tokens

ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 128 << 10
DOCUMENTS_PER_FILE = 200_000
END_ID = 0


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID, documents_per_file: int = DOCUMENTS_PER_FILE) -> None:
    """Write each document's token ids, closed by ``end_id``, to Parquet files under ``folder``.

    Columns: ``file`` (the file's number in id order), ``id_col``, ``n_tokens``
    and ``tokens``. A null or empty text has the end id only. Repeated rows are
    written as often as they come; null ids come first. An empty table gives
    files without rows. The folder is replaced.
    """
    files = max(-(-docs.count() // documents_per_file), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def encode(batch: pa.RecordBatch) -> dict:
        found = word_tokens(tokenizer_file).encode([t or "" for t in batch.column(1).to_pylist()])
        sizes = np.fromiter(map(len, found), np.int64, len(found)) + 1
        ends = np.cumsum(sizes)
        flat = np.full(ends[-1], end_id, np.int32)
        mask = np.ones(len(flat), bool)
        mask[ends - 1] = False
        flat[mask] = np.concatenate(found)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(flat))
        return {id_col: batch.column(0), "n_tokens": sizes, "tokens": lists}

    kind = dict(docs.dtypes)[id_col]
    ordered = docs.select(id_col, F.col(text_col).cast("string")).repartitionByRange(files, id_col).sortWithinPartitions(id_col)
    (
        map_batches(ordered, encode, f"`{id_col}` {kind}, n_tokens long, tokens array<int>")
        .select(F.spark_partition_id().alias("file"), id_col, "n_tokens", "tokens")
        .write.mode("overwrite")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("compression", "zstd")
        .parquet(folder)
    )


def with_starts(rows: DataFrame, metadata: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``start``, the number of ids of all documents before, to rows that have ``file`` and ``n_tokens``.

    ``metadata`` has the same two columns for all documents. Only one row for
    each file is summed up in a single place.
    """
    files = metadata.groupBy("file").agg(F.sum("n_tokens").alias("_tokens"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("_tokens").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("file").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_start") + F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return rows.join(starts, "file").withColumn("start", start).drop("file", "_start")


def token_checksums(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """All documents of a written corpus with ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit
    integers, so a copy of the corpus can be compared without its texts.
    """
    rows = spark.read.parquet(folder)

    def checksum(batch: pa.RecordBatch) -> dict:
        tokens = batch.column(3)
        ids, ends = tokens.flatten().to_numpy().astype("<u4"), np.asarray(tokens.offsets) - tokens.offsets[0].as_py()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        return {"file": batch.column(0), id_col: batch.column(1), "n_tokens": batch.column(2), "ids_crc32": np.array(sums, np.int64)}

    kind = dict(rows.dtypes)[id_col]
    sums = map_batches(rows.select("file", id_col, "n_tokens", "tokens"), checksum, f"file int, `{id_col}` {kind}, n_tokens long, ids_crc32 long")
    return with_starts(sums, rows.select("file", "n_tokens"), id_col).select(id_col, "start", "n_tokens", "ids_crc32")
