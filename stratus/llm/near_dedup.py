"""Near-duplicate documents by SetSketch bands, likelihood estimates and exact checks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stratus.llm.components import connected_components
from stratus.llm.setsketch import at_least, band_keys, band_size, sketch
from stratus.llm.text import map_batches, shingle_set, utf8
from stratus.workspace import checkpoint_root

BLOCK = 2000
#: Estimates lie this far below the threshold at most, 4.5 standard deviations, for pairs that reach it.
MARGIN = 0.1


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def link_texts(texts: list[bytes], width: int, percent: int) -> np.ndarray:
    """Number of the first text that each text is connected with by links among these texts.

    Texts that are connected already are not compared again. For the others,
    set sizes and sketches rule out pairs that cannot be similar enough, and
    the full sets decide.
    """
    sets = [shingle_set(t, width) for t in texts]
    sizes, registers = np.fromiter(map(len, sets), np.int64, len(sets)), sketch(sets)
    group = np.arange(len(sets))
    for i in range(len(sets)):
        fits = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
        others = np.flatnonzero(fits[i + 1 :]) + i + 1
        if len(others):
            others = others[at_least(registers[i], sizes[i], registers[others], sizes[others], percent / 100 - MARGIN)]
        for j in others:
            if group[j] != group[i] and similar(sets[i], sets[j], percent):
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
    return group


def _links(members: DataFrame, texts: DataFrame, keys: list[str], width: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among the ``member`` rows of each group of ``keys``."""

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("member").sort_values("member")
        ids = frame["member"].to_numpy()
        first = link_texts(frame["_text"].tolist(), width, percent)
        moved = first != np.arange(len(first))
        return pd.DataFrame({"a": ids[moved], "b": ids[first[moved]]})

    kind = dict(members.dtypes)["member"]
    return members.join(texts, "member").groupBy(*keys).applyInPandas(link, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    A document's set holds the ``width``-word shingles of its text, A-Z in lower
    case; a shorter text is one shingle. Returns ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether that is the document's own id), one row for each input
    row. Texts that are null or have no words have no shingles and no links.
    Rows that repeat an id are copies of one document; rows with a null id take
    part with their texts and are never the one kept of a group.

    Documents with equal sets stand behind their smallest id. The others meet
    in the buckets of equal sketch bands, where all members that are not yet
    connected are compared. A bucket of more than ``block`` documents is
    compared in blocks; then the members outside the bucket's largest component
    meet every other block, so no link between components is missed.
    """
    checkpoint_root(docs.sparkSession)
    rows, kind = band_size(percent / 100), dict(docs.dtypes)[id_col]

    def sign(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(t, width) for t in batch.column(1).to_pylist()]
        keys = band_keys(sketch(sets), rows)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * keys.shape[1], pa.int32()), pa.array(keys.view(np.int64).ravel()))
        return {"id": batch.column(0), "n_shingles": [len(s) for s in sets], "digest": [xxh3_128_digest(s) if len(s) else None for s in sets], "bands": lists}

    source = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("_text"))
    signed = map_batches(source, sign, f"id {kind}, n_shingles long, digest binary, bands array<long>").checkpoint()
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(F.min("id").alias("member"), F.count("*").alias("copies"), F.any_value("bands").alias("bands"))
    banded = classes.where("member IS NOT NULL").select("member", F.explode("bands").alias("bucket"))
    # Buckets with the same members say the same; one of them is enough.
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size"), F.min("member").alias("first"), F.bit_xor(F.xxhash64("member")).alias("all")).where("size > 1")
    buckets = shared.groupBy("size", "first", "all").agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    members = banded.join(buckets, "bucket").withColumn("block", F.pmod(F.xxhash64("member"), F.ceil(F.col("size") / block))).checkpoint()

    texts = source.where("id IS NOT NULL").withColumnRenamed("id", "member")
    links = _links(members.select("bucket", "block", "member"), texts, ["bucket", "block"], width, percent).checkpoint()
    found = connected_components(links)
    large = members.where(F.col("size") > block)
    if not large.isEmpty():
        found = connected_components(links.union(_across_blocks(large, found, texts, width, percent, block)))

    copies = classes.where("copies > 1").select("digest", F.col("member").alias("_first"))
    whole = signed.drop("bands").join(copies, "digest", "left").withColumn("_class", F.coalesce("_first", "id"))
    named = whole.join(found.withColumnRenamed("node", "_class"), "_class", "left").withColumn("component_id", F.coalesce("component", "_class"))
    return named.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def _across_blocks(large: DataFrame, found: DataFrame, texts: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """Links between members of different blocks of a bucket that are in different components so far."""
    named = large.join(found.withColumnRenamed("node", "member"), "member", "left").withColumn("component", F.coalesce("component", "member"))
    counts = named.groupBy("bucket", "component").count()
    main = counts.groupBy("bucket").agg(F.max_by("component", "count").alias("main"), F.sum("count").alias("all"), F.max("count").alias("most"))
    named = named.join(main, "bucket").withColumn("parts", F.ceil((F.col("all") - F.col("most")) / block)).where("parts > 0")
    blocks = F.ceil(F.col("size") / block)
    hosts = named.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    guests = named.where("component <> main").withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "member"), "parts")).withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    keys = ["bucket", "block", "part"]
    return _links(hosts.select(*keys, "member").union(guests.select(*keys, "member")), texts, keys, width, percent)
