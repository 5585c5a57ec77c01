"""From raw documents to packed training sequences.

Five stages, each written before the next one reads it: quality rules, near
duplicates, benchmark passages, secrets, packing. All but the last return
documents with the columns they came with, whatever these are called. An empty
table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.decontamination import find_passages
from stratus.llm.near_dedup import near_duplicates
from stratus.llm.packing import pack_documents, token_counts
from stratus.llm.quality import quality_report
from stratus.llm.queries import tokenizer_file
from stratus.llm.secrets import scan_secrets, train_models
from stratus.llm.string_samples import labelled_samples
from stratus.sources.tables import read_table
from stratus.workspace import fresh_dir


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents as ``doc`` with a number of their own each, ``row``, in the order of their ids; nulls come last.

    Unique whole-number ids are such numbers. Where ids repeat or are null, the
    rows are numbered and written, so that every later read sees the same numbers.
    ``text`` and ``lang`` stand beside them for the operators.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    unclear = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if dict(docs.dtypes)["doc_id"] in ("int", "bigint") and unclear.isEmpty():
        rows = docs.select(F.col("doc_id").alias("row"), whole)
    else:
        folder = fresh_dir(spark, "numbered")
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).select(whole)
        ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
        rows = spark.read.parquet(folder)
    return rows.select("row", "doc", "doc.text", "doc.lang")


def _matching(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that are among the verdicts."""
    return rows.join(verdicts.select("row"), "row", "left_semi").select("doc.*")


def _with_text(rows: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """The documents with the new texts of ``column`` where there are any, and their lengths in step."""
    changes = found.select("row", F.col(column).alias("new")).where("new IS NOT NULL")
    changed, length = F.col("new").isNotNull(), F.length("new").cast(rows.select("doc.n_chars").dtypes[0][1])
    doc = F.when(changed, F.col("doc").withField("text", F.col("new")).withField("n_chars", length)).otherwise(F.col("doc"))
    return rows.join(changes, "row", "left").select(doc.alias("doc")).select("doc.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts do not; equal rows stay or go together."""
    rows = _numbered(spark, docs)
    return _matching(rows, quality_report(rows, id_col="row").where("kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others. Repeated rows are such a group."""
    rows = _numbered(spark, docs)
    return _matching(rows, near_duplicates(rows, id_col="row").where("kept"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that benchmark items contain; those with nothing left are dropped."""
    rows = _numbered(spark, docs)
    cleaned = _with_text(rows, find_passages(rows, read_table(spark, tables_dir, "benchmark"), id_col="row"), "cleaned")
    return cleaned.where(F.length(F.trim("text")) > 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their secrets replaced by a mark; all rows stay."""
    rows = _numbered(spark, docs)
    return _with_text(rows, scan_secrets(rows, train_models(labelled_samples(spark)), id_col="row"), "redacted")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences. A null text is one end token."""
    return pack_documents(token_counts(docs, tokenizer_file()))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; each stage reads what the one before has written."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
