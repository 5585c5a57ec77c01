"""The operators applied to the tables of a folder, with production parameters.

Each function takes a session and a tables folder and returns one row for every
row of its table, with digests in place of long texts and lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.decontamination import find_passages
from stratus.llm.filter_audit import audit_filters, later_copies, text_measures
from stratus.llm.html_text import extract_text
from stratus.llm.near_dedup import near_duplicates
from stratus.llm.packing import pack_documents, token_counts
from stratus.llm.personal_data import scan_personal_data
from stratus.llm.quality import quality_report
from stratus.llm.secrets import scan_secrets, train_models
from stratus.llm.sharding import shard_rows
from stratus.llm.string_samples import labelled_samples
from stratus.llm.substring_dedup import remove_repeats
from stratus.llm.token_files import token_checksums, write_tokens
from stratus.llm.url_filter import filter_urls
from stratus.llm.vector_codes import codebook_digest, compress_vectors
from stratus.sources.tables import read_table
from stratus.workspace import fresh_dir

#: Hosts and path prefixes that are blocked or allowed; the longest that fits holds.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
SHARDS = 24


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is blocked or allowed, and by which rule."""
    return filter_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 to 8,192 tokens."""
    return pack_documents(token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file()))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of each document, by known patterns and by models of random and ordinary strings."""
    docs = read_table(spark, tables_dir, "documents")
    found = scan_secrets(docs, train_models(labelled_samples(spark)))
    return found.select(
        "doc_id",
        *map(_count, ("assign", "access", "hex")),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 20 words or more from earlier on, and a digest of the rest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = extract_text(read_table(spark, tables_dir, "pages").select(F.struct("page_id", "url").alias("page"), "html"), id_col="page")
    return texts.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents linked by 85 % common three-word shingles, and the one to keep of each group."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def token_file_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and read back where each lies, with a checksum of its ids."""
    folder = fresh_dir(spark, "token-files")
    write_tokens(read_table(spark, tables_dir, "documents"), folder, tokenizer_file())
    return token_checksums(spark, folder)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality_report(read_table(spark, tables_dir, "documents"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in 24 shuffled shards with equal numbers of rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return shard_rows(rows, SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove at each step of each order, for each language.

    A: under 100 words; B: under 80 % distinct words; C: over 10 % capitals; D:
    symbols of mark-up or code; E: a copy of a document with a smaller id.
    """
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    docs = later_copies(text_measures(read_table(spark, tables_dir, "documents"), keep=("lang",)))
    failures = {
        "A": F.col("words") < 100,
        "B": 100 * F.col("distinct_words") < 80 * F.col("words"),
        "C": 100 * F.col("capitals") > 10 * F.col("chars"),
        "D": F.col("symbols"),
        "E": F.col("copied"),
    }
    counted = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return audit_filters(docs.join(labels, "doc_id", "left"), failures, counted, F.coalesce("lang", F.lit("")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of each document: addresses, cards, phone numbers, accounts and logins."""
    kinds = ("email", "ip", "card", "phone")
    return scan_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(_count, kinds),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector as four bytes, with its error and that of all vectors of its label."""
    coded, codebooks = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
