"""A uniform shuffle of rows into shards of exact sizes.

How many rows each block of the input sends to each shard is drawn beforehand:
a matrix with the block sizes as row sums and the shard sizes as column sums,
filled with hypergeometric draws, as if all rows had been shuffled together.
Then rows are permuted within their block, cut into the drawn counts, sent to
their shards, and permuted again there.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 50_000


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without return from ``good + bad`` are good.

    Inverts the distribution over its support, or over 60 standard deviations
    around the mean where the support is wider; what lies outside has a
    probability below the precision of a float.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mean = draws * good / total
    spread = 60 * (1 + (mean * (bad / total) * (total - draws) / max(1, total - 1)) ** 0.5)
    low, high = max(low, int(mean - spread)), min(high, int(mean + spread) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(block_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, drawn as for a uniform shuffle of all rows."""
    rng, left = random.Random(seed), list(shard_sizes)
    matrix = []
    for size in block_sizes:
        row, rest = [], sum(left)
        for shard, room in enumerate(left):
            taken = hypergeometric(rng, room, rest - room, size - sum(row))
            rest -= room
            left[shard] -= taken
            row.append(taken)
        matrix.append(row)
    return matrix


def shard_rows(rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Shuffle ``rows`` uniformly into ``shards`` shards whose sizes differ by one row at most.

    Returns all columns with ``shard`` (from 0) and ``slot``, the row's place in
    its shard, from 0 without gaps; columns of these names are replaced. The
    shuffle is the same for the same keys, ``seed`` and ``block_rows``, whatever
    the session's settings. ``key`` identifies the rows: repeated keys are kept,
    each in a place of its own, and rows with a null key are dealt out by their
    other columns. An empty table gives an empty result. The driver handles
    counts of blocks only.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    # The input columns travel in one field, so their names cannot clash with those used here.
    row = F.struct(*[F.col(f"`{c}`") for c in names])
    identity = F.when(F.col(key).isNull(), F.xxhash64(F.lit(seed), row)).otherwise(F.xxhash64(F.lit(seed), F.col(key)))
    blocks = max(1, -(-rows.count() // block_rows))
    dealt = rows.select(row.alias("row"), identity.alias("place")).withColumn("block", F.pmod(F.xxhash64(F.lit("block"), "place"), F.lit(blocks)))
    sizes = sorted((r["block"], r["count"]) for r in dealt.groupBy("block").count().collect())
    total = sum(n for _, n in sizes)
    shard_sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([n for _, n in sizes], shard_sizes, seed)
    cuts = rows.sparkSession.createDataFrame(
        [(block, np.cumsum(counts).tolist()) for (block, _), counts in zip(sizes, matrix)], "block long, cuts array<long>"
    )

    order = ["place", F.col("row")[key]]
    within = Window.partitionBy("block").orderBy(*order)
    sent = (
        dealt.withColumn("rank", F.row_number().over(within))
        .join(cuts, "block")
        .select("row", F.size(F.filter("cuts", lambda cut: cut < F.col("rank"))).alias("shard"), F.xxhash64(F.lit("slot"), "place").alias("place"))
        .withColumn("bin", F.pmod(F.shiftright("place", 8), F.lit(-(-blocks // shards))))
    )
    bins = sent.groupBy("shard", "bin").count()
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select("shard", "bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    slot = F.col("start") + F.row_number().over(Window.partitionBy("shard", "bin").orderBy(*order)) - 1
    return sent.join(starts, ["shard", "bin"]).select(*[F.col("row")[c].alias(c) for c in names], "shard", slot.alias("slot"))
