"""A word n-gram model with Kneser-Ney counts over the character model of :mod:`stratus.llm.ngram_model`.

A word's probability depends on the word before it. A pair of words counts as
often as there are different words before the pair, so a text weighs the same
however many copies of it there are. Each occurrence is judged without the run
of three words that it belongs to: a document's own text does not make it
likely. Hence pairs seen after one word only never raise a probability, and the
stored model needs only the others. What a word's followers leave over goes to
the character model, which knows any word.

Words are compared by hashes: one run of three words takes 8 bytes. A task
gathers the runs of some documents and deals them by the middle word and a part
of the last one, so that a frequent word is split over many groups.

Every executor holds a copy of the model, so a stored pair takes 4 bytes. Groups
are ranges of packed pairs: one after the other, they are sorted.
"""

from __future__ import annotations

import itertools
import uuid
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stratus.llm.ngram_model import Arrays, array, discounts, publish
from stratus.llm.side_files import distribute, stored
from stratus.llm.text import map_batches, word_hashes

CONTEXT_BITS, WORD_BITS, BEFORE_BITS = 28, 20, 16
_SPLIT_BITS = 4
#: Stored pairs are found by their first bits; the rest stands beside a count, which is exact below ``MANY``.
INDEX_BITS, COUNT_BITS = 20, 4
_REST_BITS = CONTEXT_BITS + WORD_BITS - INDEX_BITS
MANY = (1 << COUNT_BITS) - 1
#: Texts whose words are numbered together.
TEXTS = 1000
#: Characters of text for each group of runs; a group has at most one run for each word.
GROUP_CHARS = 1 << 25
FEWEST_GROUPS = 32


class WordModel(NamedTuple):
    """Names of the published arrays, and what is taken from counts of none, one, two, and three or more.

    ``frequent`` has the counts of pairs that were counted ``MANY`` times or more.
    """

    contexts: str
    pairs: str
    frequent: str
    cuts: tuple[float, float, float, float]


def numbered_words(texts: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct words of some texts, and each text as numbers of these."""
    # A new word takes the next number. The counter does not refer to the index, so the words are freed on return.
    index: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)
    codes = [np.fromiter(map(index.__getitem__, t.split()), np.int64) for t in texts]
    return list(index), codes


def word_runs(words: list[bytes], codes: list[np.ndarray]) -> np.ndarray:
    """For each word of the texts, in order: the word before it, itself and the word before both, packed in this order.

    The first bits of a word are added to those of the word before it, so that what
    follows a frequent word lies in many places.
    """
    hashes = np.append(word_hashes(words), np.uint64(0))
    start = np.full(2, len(words))
    flat = np.concatenate([part for text in codes for part in (start, text)])
    found = hashes[flat]
    before, context, word = (
        found[i : len(found) - 2 + i] >> np.uint64(64 - bits) for i, bits in enumerate((BEFORE_BITS, CONTEXT_BITS, WORD_BITS))
    )
    context = context + _shift(word) & np.uint64((1 << CONTEXT_BITS) - 1)
    runs = (context << np.uint64(WORD_BITS) | word) << np.uint64(BEFORE_BITS) | before
    return runs[flat[2:] != len(words)]


def _shift(words: np.ndarray) -> np.ndarray:
    kind = words.dtype.type
    return words >> kind(WORD_BITS - _SPLIT_BITS) << kind(CONTEXT_BITS - _SPLIT_BITS)


def _contexts(pairs: np.ndarray) -> np.ndarray:
    """The first words of packed pairs."""
    return (pairs >> WORD_BITS) - _shift(pairs & (1 << WORD_BITS) - 1) & (1 << CONTEXT_BITS) - 1


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[_firsts(values)]


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array starts."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def _pack(runs: np.ndarray) -> bytes:
    """Sorted numbers as compressed differences, with bytes of equal rank side by side."""
    ranks = np.diff(runs, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return pa.compress(ranks.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, count: int) -> np.ndarray:
    ranks = np.frombuffer(pa.decompress(packed, 8 * count, "zstd"), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(ranks.T).view(np.uint64).ravel(), dtype=np.uint64)


def _deal(texts: DataFrame, bits: int) -> DataFrame:
    """The distinct runs of some texts at a time, in ``2 ** bits`` groups."""

    def deal(batch: pa.RecordBatch) -> dict:
        everything = [t or b"" for t in batch.column(0).to_pylist()]
        runs = _distinct(np.concatenate([word_runs(*numbered_words(everything[i : i + TEXTS])) for i in range(0, len(everything), TEXTS)]))
        group = (runs >> np.uint64(64 - bits)).astype(np.int64)
        first = _firsts(group)
        parts = np.split(runs, first[1:]) if len(first) else []
        return {"group": group[first], "count": [len(p) for p in parts], "runs": [_pack(p) for p in parts]}

    return map_batches(texts, deal, "group long, count long, runs binary")


_SUMS = ["n", "n1", "n2", "n3", "n4", "followers"]
_COUNTED = pa.schema([("kind", pa.string()), *((c, pa.int64()) for c in ("key", *_SUMS)), ("pairs", pa.binary()), ("sizes", pa.binary())])


def _count(table: pa.Table, bits: int) -> pa.Table:
    """Counts of one of ``2 ** bits`` groups: pairs that follow two words or more, and sums for each context.

    One row holds all pairs, packed, and how many there are for each value of their first bits.
    """
    group = table.column("group")[0].as_py()
    runs = _distinct(np.concatenate([_unpack(r, n) for r, n in zip(table.column("runs").to_pylist(), table.column("count").to_pylist())]))
    pairs = runs >> np.uint64(BEFORE_BITS)
    first = _firsts(pairs)
    n, pairs = np.diff(first, append=len(pairs)), pairs[first].astype(np.int64)
    first = _firsts(pairs >> (WORD_BITS - _SPLIT_BITS))
    sums = [np.add.reduceat(x.astype(np.int64), first) for x in (n, n == 1, n == 2, n == 3, n == 4)] + [np.diff(first, append=len(pairs))]
    often, many = n > 1, n >= MANY
    packed = (pairs[often] & (1 << _REST_BITS) - 1) << COUNT_BITS | np.minimum(n[often], MANY)
    places = 1 << INDEX_BITS - bits
    sizes = np.bincount((pairs[often] >> _REST_BITS) - group * places, minlength=places)
    rows = [
        {"kind": ["pairs"], "key": [group], "pairs": [packed.astype(np.uint32).tobytes()], "sizes": [sizes.astype(np.uint32).tobytes()]},
        {"kind": ["frequent"] * int(many.sum()), "key": pairs[many], "n": n[many]},
        {"kind": ["context"] * len(first), "key": _contexts(pairs[first]), **dict(zip(_SUMS, sums))},
    ]
    return pa.concat_tables([pa.table([pa.array(r[f.name], f.type) if f.name in r else pa.nulls(len(r["key"]), f.type) for f in _COUNTED], schema=_COUNTED) for r in rows])


def _publish_pairs(groups: DataFrame) -> str:
    """Give every executor the packed pairs, and where those with the same first bits start. The driver holds one group at a time."""
    name, spark = f"pairs-{uuid.uuid4().hex}", groups.sparkSession
    found = sorted((r.key, r.sizes) for r in groups.select("key", "sizes").collect())
    starts = np.zeros((1 << INDEX_BITS) + 1, np.uint32)
    for group, sizes in found:
        size = len(sizes) // 4
        starts[1 + group * size : 1 + (group + 1) * size] = np.frombuffer(sizes, np.uint32)

    def packed() -> Iterator[bytes]:
        for group, _ in found:
            yield groups.where(F.col("key") == group).first().pairs

    distribute(spark, f"{name}.starts", [np.cumsum(starts, dtype=np.uint32).tobytes()])
    distribute(spark, f"{name}.packed", packed())
    return name


def train_words(texts: DataFrame, chars: int) -> WordModel:
    """Count the words of the UTF-8 texts in the only column, which have about ``chars`` characters."""
    bits = min(max(FEWEST_GROUPS, chars // GROUP_CHARS).bit_length() - 1, INDEX_BITS)

    def count(table: pa.Table) -> pa.Table:
        return _count(table, bits)

    counts = stored(_deal(texts, bits).groupBy("group").applyInArrow(count, from_arrow_schema(_COUNTED)))
    contexts = stored(counts.where("kind = 'context'").groupBy("key").agg(*[F.sum(c).alias(c) for c in _SUMS]))
    once = contexts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in _SUMS[1:5]]).first()
    cuts = (0.0, *discounts(once))
    more = F.col("followers") - F.col("n1") - F.col("n2")
    cut = F.col("n1") * cuts[1] + F.col("n2") * cuts[2] + more * cuts[3]
    return WordModel(
        publish(contexts.where("n > 1").select("key", "n", cut.alias("cut"))),
        _publish_pairs(counts.where("kind = 'pairs'")),
        publish(counts.where("kind = 'frequent'").select("key", "n")),
        cuts,
    )


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the wanted keys stand among the sorted ones, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _times(model: WordModel, pairs: np.ndarray) -> np.ndarray:
    """How often each of the pairs was counted; those that are not stored were counted once."""
    starts, packed = (array(f"{model.pairs}.{part}", np.uint32) for part in ("starts", "packed"))
    place, wanted = pairs >> _REST_BITS, (pairs & (1 << _REST_BITS) - 1) << COUNT_BITS
    low, end = starts[place].astype(np.int64), starts[place + 1].astype(np.int64)
    high, left = end.copy(), np.flatnonzero(low < end)
    while len(left):
        middle = (low[left] + high[left]) // 2
        less = packed[middle] < wanted[left]
        low[left[less]], high[left[~less]] = middle[less] + 1, middle[~less]
        left = left[low[left] < high[left]]
    n, inside = np.ones(len(pairs)), np.flatnonzero(low < end)
    found = packed[low[inside]].astype(np.int64)
    there = found >> COUNT_BITS == wanted[inside] >> COUNT_BITS
    n[inside[there]] = found[there] & MANY
    many, known = np.flatnonzero(n == MANY), Arrays(model.frequent)
    n[many] = known["n"][_look_up(known["key"], pairs[many])[0]] if len(many) else 0
    return n


def score_words(model: WordModel, words: list[bytes], codes: list[np.ndarray], below: np.ndarray) -> np.ndarray:
    """The log-probability of each text; ``below`` has that of each distinct word in the character model.

    The texts must be among those that were counted.
    """
    pairs, which = np.unique((word_runs(words, codes) >> np.uint64(BEFORE_BITS)).astype(np.int64), return_inverse=True)
    n, total, cut = _times(model, pairs), np.ones(len(pairs)), np.full(len(pairs), model.cuts[1])
    known = Arrays(model.contexts)
    contexts, context = np.unique(_contexts(pairs), return_inverse=True)
    at, there = (found[context] for found in _look_up(known["key"], contexts))
    total[there], cut[there] = known["n"][at[there]], known["cut"][at[there]]
    # The run that is judged does not count.
    cuts = np.array(model.cuts)
    had, has = (cuts[np.minimum(k, 3).astype(np.int64)] for k in (n, n - 1))
    others = np.maximum(total - 1, 1)
    with np.errstate(divide="ignore"):
        seen = np.log((n - 1 - has) / others)
        left = np.log(np.where(total > 1, np.clip((cut - had + has) / others, 1e-9, 1), 1))
    logs = np.logaddexp(seen[which], left[which] + below[np.concatenate(codes)])
    ends = np.cumsum([len(c) for c in codes])
    sums = np.append(0, np.cumsum(logs))
    return sums[ends] - sums[ends - [len(c) for c in codes]]
