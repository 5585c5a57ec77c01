"""Benchmark passages in training documents, found with one FM-index for each shard of documents."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.fm_index import FMIndex
from stratus.llm.text import map_batches, utf8
from stratus.workspace import checkpoint_root

WINDOW = 10
SHARD_BYTES = 8 << 20
BENCHMARK_BYTES = 32 << 20
#: Bytes by what they stand for in a word: digits, letters in lower case, and all of non-ASCII text; else a blank.
_FOLD = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


class Phrases:
    """The windows of benchmark items as codes of their words."""

    def __init__(self, items: list[tuple[str, bytes]], window: int) -> None:
        self.codes: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for name, text in items:
            # Code 0 ends an index and code 1 separates stretches of text.
            codes = [self.codes.setdefault(w, len(self.codes) + 2) for w in words_of(text)]
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                owners[tuple(codes[i : i + window])].add(name)
        phrases = list(owners)
        self.items = [sorted(owners[p]) for p in phrases]
        self.lengths = np.array([len(p) for p in phrases], np.int64)
        self.patterns = np.array([(0,) * (window - len(p)) + p for p in phrases], np.int64).reshape(-1, window)
        self.shortest = int(self.lengths.min()) if phrases else 0
        pairs = {(a, b) for p in phrases for a, b in zip(p, p[1:])}
        self.pairs = np.unique(np.array([a * self.base + b for a, b in pairs], np.int64))

    @property
    def base(self) -> int:
        return len(self.codes) + 2

    def stretches(self, codes: np.ndarray) -> np.ndarray:
        """Words that an occurrence can cover: in runs of neighbours known from the phrases, as long as the shortest phrase."""
        if len(codes) == 0 or not self.shortest:
            return np.zeros(len(codes), bool)
        keys = codes[:-1] * self.base + codes[1:]
        at = np.minimum(np.searchsorted(self.pairs, keys), max(0, len(self.pairs) - 1))
        joined = (self.pairs[at] == keys) if len(self.pairs) else np.zeros(len(keys), bool)
        run = np.concatenate([[0], np.cumsum(~joined)])
        return (np.bincount(run)[run] >= self.shortest) & (codes > 1)


def search_shard(texts: list[bytes | None], phrases: Phrases) -> list[tuple[int, np.ndarray, set[str]]]:
    """For each text: its number of words, the numbers of the words inside occurrences, and the items found."""
    code, parts, owner, place, sizes = phrases.codes.get, [], [], [], []
    for i, text in enumerate(texts):
        words = words_of(text)
        sizes.append(len(words))
        codes = np.fromiter(map(code, words, repeat(1)), np.int64, len(words))
        kept = np.flatnonzero(phrases.stretches(codes))
        if len(kept):
            cuts = np.flatnonzero(np.diff(kept) > 1) + 1
            parts.append(np.append(np.insert(codes[kept], cuts, 1), 1))
            place.append(np.append(np.insert(kept, cuts, -1), -1))
            owner.append(np.full(len(parts[-1]), i))
    found = [(n, np.empty(0, np.int64), set()) for n in sizes]
    if not parts:
        return found
    text, place, owner = np.concatenate(parts), np.concatenate(place), np.concatenate(owner)
    which, starts = FMIndex(text).search(phrases.patterns, phrases.lengths)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + phrases.lengths[which], -1)
    hit = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    for part in np.split(hit, np.flatnonzero(np.diff(owner[hit])) + 1) if len(hit) else ():
        found[owner[part[0]]] = (sizes[owner[part[0]]], place[part], set())
    for i, phrase in set(zip(owner[starts].tolist(), which.tolist())):
        found[i][2].update(phrases.items[phrase])
    return found


def without_words(text: str, hit: np.ndarray) -> tuple[str, list[tuple[int, int]]]:
    """The text without runs of consecutive hit words, and the character spans that were cut out."""
    words = [m.span() for m in _WORD.finditer(text)]
    runs = np.split(hit, np.flatnonzero(np.diff(hit) > 1) + 1)
    spans = [(words[r[0]][0], words[r[-1]][1]) for r in runs]
    starts, ends = [0, *(b for _, b in spans)], [*(a for a, _ in spans), len(text)]
    return "".join(text[a:b] for a, b in zip(starts, ends)), spans


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """Find benchmark passages in documents.

    An item is looked for by its runs of ``window`` consecutive words; an item
    of fewer words, but not none, is looked for as a whole. Returns one row for
    each input row: ``id_col``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``items`` (sorted ids of the items found, as strings),
    ``spans`` (character spans to remove, merged) and ``cleaned`` (the text
    without them; null if nothing was found). Null texts have no words; items
    with a null text say nothing, and items with a null id count without a name.

    Repeated rows are searched each for itself, and an empty table gives an
    empty result. Texts are read whole; one text may fill a shard of its own.

    Benchmarks beyond ``block_bytes`` are searched in blocks. Each block takes a
    pass over the documents, which is written before the next one begins, so the
    driver and every task hold the phrases of one block only.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), utf8(item_text_col).alias("words")).where("words IS NOT NULL")
    total = items.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    none = F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items")
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"), *none)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block)
        last = block == blocks - 1
        found, shared = _search(rows, Phrases([(r.item, bytes(r.words)) for r in part.collect()], window), last)
        if last:
            return found.withColumnRenamed("id", id_col)
        rows = found.checkpoint()
        shared.unpersist()


def _search(rows: DataFrame, phrases: Phrases, last: bool) -> tuple[DataFrame, Broadcast]:
    """Add the words and items that one block of phrases hits to those found so far, and on the last pass cut them out."""
    shared = rows.sparkSession.sparkContext.broadcast(phrases)

    def search(batch: pa.RecordBatch) -> dict:
        texts, hits, items = (batch.column(i).to_pylist() for i in (1, 2, 3))
        made, start = [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and size < SHARD_BYTES:
                size += len(texts[end] or b"")
                end += 1
            for i, (n_words, hit, names) in enumerate(search_shard(texts[start:end], shared.value), start):
                hit = np.union1d(hit, np.array(hits[i], np.int64)) if hits[i] else hit
                names = sorted(names.union(items[i]) - {""})
                if last:
                    cleaned, spans = without_words(texts[i].decode(), hit) if len(hit) else (None, [])
                    made.append((n_words, len(hit), names, [{"start": a, "end": b} for a, b in spans], cleaned))
                else:
                    made.append((texts[i], hit.tolist(), names))
            start = end
        return {"id": batch.column(0), **dict(zip(columns, map(list, zip(*made))))}

    kind = dict(rows.dtypes)["id"]
    schema = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>, cleaned string" if last else "text binary, hits array<int>, items array<string>"
    columns = ("n_words", "n_hit", "items", "spans", "cleaned") if last else ("text", "hits", "items")
    return map_batches(rows, search, f"id {kind}, {schema}"), shared
