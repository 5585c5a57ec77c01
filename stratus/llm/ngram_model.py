"""A character n-gram model with modified Kneser-Ney smoothing.

Spark counts the n-grams and smooths them. The finished log-probabilities are
stored behind their n-grams' sorted hashes in a file that tasks map into
memory, so the model may outgrow a task's heap. N-grams run within words, with
word boundaries as characters: a word's probability is the same wherever it
stands, and a task scores each distinct word once.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.side_files import distribute, local_copy, stored
from stratus.llm.text import map_batches, mix, window_hashes

ORDER = 4
EDGE = "\n"
SLICE_GRAMS = 1_000_000


def gram_keys(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of the words, one for each character and one for each word's end.

    Returns their hashes, their code points, and the number of n-grams of each word.
    """
    gap = EDGE * (order - 1)
    points = np.frombuffer((gap + "".join(w + gap for w in words)).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    # Each word starts its own n-grams order - 2 characters later than the n-grams counted so far.
    starts = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)) * (order - 2), sizes)
    keys = window_hashes(mix(points.astype(np.uint64)), order)[starts]
    return keys.view(np.int64), np.lib.stride_tricks.sliding_window_view(points, order)[starts], sizes


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``key``, ``gram`` and its count ``n`` over all words of the UTF-8 texts in the only column."""

    def count_some(texts: list[bytes | None]) -> tuple[np.ndarray, list[str], np.ndarray]:
        seen = Counter(chain.from_iterable((text or b"").split() for text in texts))
        if not seen:
            return np.empty(0, np.int64), [], np.empty(0, np.int64)
        keys, points, sizes = gram_keys([w.decode() for w in seen], order)
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        times = np.repeat(np.fromiter(seen.values(), np.int64, len(seen)), sizes)
        return keys, np.ascontiguousarray(points[first]).view(f"<U{order}").ravel().tolist(), np.bincount(which, times).astype(np.int64)

    def count(batch: pa.RecordBatch) -> dict:
        texts = batch.column(0).to_pylist()
        keys, grams, counts = zip(*(count_some(texts[i : i + 1000]) for i in range(0, len(texts), 1000)))
        return {"key": np.concatenate(keys), "gram": list(chain.from_iterable(grams)), "n": np.concatenate(counts)}

    return map_batches(texts, count, "key long, gram string, n long").groupBy("key", "gram").agg(F.sum("n").alias("n"))


def discounts(once: Sequence[int]) -> tuple[float, float, float]:
    """What modified Kneser-Ney takes from counts of one, two, and three or more.

    ``once`` tells how many n-grams were counted one, two, three and four times.
    """
    share = once[0] / (once[0] + 2 * once[1]) if once[0] else 0.5
    return tuple(min(max(i - (i + 1) * share * once[i] / max(1, once[i - 1]), 0.1 * i), 0.9 * i) for i in (1, 2, 3))


def smooth(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``key`` and ``log_p``, the interpolated log-probability of each counted n-gram's last character after the others.

    Orders below the highest count how many different characters an n-gram follows.
    """
    levels = [counts]
    for _ in range(order - 1):
        levels.append(levels[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n")))
    lower = None
    for k, level in enumerate(reversed(levels)):
        one, two, more = discounts(level.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first())
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = Window.partitionBy(F.expr(f"substring(gram, 1, {k})"))
        rows = level.withColumns({"cut": cut, "total": F.sum("n").over(context), "suffix": F.expr("substring(gram, 2)")})
        rows = rows.withColumn("left", F.sum("cut").over(context) / F.col("total"))
        rows = rows.withColumn("below", F.lit(1 / (level.count() + 1))) if lower is None else rows.join(lower, "suffix")
        p = (F.col("n") - F.col("cut")) / F.col("total") + F.col("left") * F.col("below")
        lower = rows.select(F.col("gram").alias("suffix"), p.alias("below"))
    return rows.select("key", F.log(p).alias("log_p"))


def publish(table: DataFrame) -> str:
    """Give every executor the columns of a written table as arrays, sorted by ``key``; returns the name to find them by.

    The driver holds one slice of the range of keys at a time. The table is
    sorted first, so that a slice is read without the others.
    """
    name, spark = f"table-{uuid.uuid4().hex}", table.sparkSession
    table = stored(table.orderBy("key"))
    low, high, rows = table.agg(F.min("key"), F.max("key"), F.count("*")).first()
    low, high, slices = low or 0, high or 0, -(-rows // SLICE_GRAMS) or 1
    edges = [low + i * (high - low + 1) // slices for i in range(slices)] + [high + 1]

    def column(values: str) -> Iterator[bytes]:
        for start, end in zip(edges, edges[1:]):
            part = table.where(F.col("key").between(start, end - 1)).select("key", F.col(values).alias("value")).toArrow()
            order = np.argsort(part["key"].to_numpy())
            yield part["value"].to_numpy()[order].astype(np.int64 if values == "key" else np.float32).tobytes()

    for c in table.columns:
        distribute(spark, f"{name}.{c}", column(c))
    return name


@lru_cache(maxsize=16)
def array(file: str, kind: type) -> np.ndarray:
    """A distributed file of numbers, mapped into memory."""
    path = local_copy(file)
    return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)


class Arrays:
    """The published columns of a table, mapped into memory: ``Arrays(name)["key"]``."""

    def __init__(self, name: str) -> None:
        self.name = name

    def __getitem__(self, column: str) -> np.ndarray:
        return array(f"{self.name}.{column}", np.int64 if column == "key" else np.float32)


def score(name: str, words: list[str], order: int = ORDER) -> np.ndarray:
    """The log-probability of each word, its end included; all words must be from the texts that were counted."""
    if not words:
        return np.empty(0)
    keys, logs = (Arrays(name)[c] for c in ("key", "log_p"))
    wanted, _, sizes = gram_keys(words, order)
    return np.add.reduceat(logs[np.searchsorted(keys, wanted)].astype(float), np.cumsum(sizes) - sizes)
