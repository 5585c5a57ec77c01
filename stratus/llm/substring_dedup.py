"""Removal of long word passages that occur earlier in the corpus.

The corpus is seen as a de Bruijn graph whose edges are the windows of
``width`` consecutive words. Neighbouring windows that share their anchor, the
``ANCHOR``-word run with the smallest hash, form a nonbranching path and are
handled as one row. Equal windows have equal anchors, so only paths that meet
at an anchor need to be compared: equal paths as a whole, and where different
paths branch off, their windows one by one, read at their source coordinates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import map_batches, run_hashes, utf8, window_hashes, word_hashes
from stratus.workspace import checkpoint_root

ANCHOR = 5
_PLACE = np.uint64(0xFFFFFFFF)


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each run of ``width`` values, the first of equals.

    Values are compared by their upper half; the position takes the lower one.
    """
    lowest, covered = (values & ~_PLACE) | np.arange(len(values), dtype=np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    return (lowest & _PLACE).astype(np.int64)


def anchored_paths(hashes: np.ndarray, width: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, hash of all words, first window and number of windows of each path of a document."""
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    runs = window_hashes(hashes, anchor)
    at = smallest_in_windows(runs, width - anchor + 1)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    windows = np.diff(starts, append=len(at))
    return runs[at[starts]], run_hashes(hashes, starts, starts + windows + width - 1), starts, windows


def _paths(docs: DataFrame, width: int, anchor: int, kind: str) -> DataFrame:
    def find(batch: pa.RecordBatch) -> dict:
        found, counts = [], []
        for text in batch.column(1).to_pylist():
            found.append(anchored_paths(word_hashes((text or b"").split()), width, anchor))
            counts.append(len(found[-1][0]))
        anchors, paths, starts, windows = (np.concatenate(x) for x in zip(*found))
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        return {"anchor": anchors.view(np.int64), "path": paths.view(np.int64), "id": ids, "start": starts, "windows": windows}

    return map_batches(docs, find, f"anchor long, path long, id {kind}, start int, windows int")


def repeated_spans(docs: DataFrame, width: int, anchor: int = ANCHOR) -> DataFrame:
    """Word spans ``[start, end)`` of ``docs`` (``id``, ``_text``) covered by windows that start earlier elsewhere."""
    checkpoint_root(docs.sparkSession)
    kind = dict(docs.dtypes)["id"]
    paths = _paths(docs, width, anchor, kind)
    shared = paths.groupBy("anchor").count().where("count > 1").select("anchor")
    rows = paths.join(shared, "anchor").checkpoint()

    place = F.struct("id", "start")
    firsts = rows.groupBy("anchor", "path").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.any_value("windows").alias("windows")).checkpoint()
    copied = rows.join(firsts.where("n > 1").select("anchor", "path", "first"), ["anchor", "path"]).where(~place.eqNullSafe(F.col("first")))
    whole = copied.select("id", "start", (F.col("start") + F.col("windows") + (width - 1)).alias("end"))

    branching = firsts.join(firsts.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1"), "anchor")
    wanted = branching.select("first.id", F.struct("first.start", "windows", "anchor").alias("path")).groupBy("id").agg(F.collect_list("path").alias("paths"))
    windows = _windows(docs, wanted, width, kind)
    earliest = windows.groupBy("anchor", "window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(earliest, ["anchor", "window"]).where(~place.eqNullSafe(F.col("first")))
    return whole.union(later.select("id", "start", (F.col("start") + width).alias("end")))


def _windows(docs: DataFrame, wanted: DataFrame, width: int, kind: str) -> DataFrame:
    """The single windows of the wanted paths of each document."""

    def read(batch: pa.RecordBatch) -> dict:
        anchors, hashes, starts, owners = [], [], [], []
        for i, (text, paths) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            found = window_hashes(word_hashes((text or b"").split()), width)
            first, count = (np.array([p[k] for p in paths], np.int64) for k in ("start", "windows"))
            at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            keep = at < len(found)
            anchors.append(np.repeat(np.array([p["anchor"] for p in paths], np.int64), count)[keep])
            hashes.append(found[at[keep]])
            starts.append(at[keep])
            owners.append(np.full(keep.sum(), i))
        owner = pa.array(np.concatenate(owners))
        return {"anchor": np.concatenate(anchors), "window": np.concatenate(hashes).view(np.int64), "id": batch.column(0).take(owner), "start": np.concatenate(starts)}

    named = wanted.withColumnRenamed("id", "_id")
    rows = docs.join(named, docs["id"].eqNullSafe(named["_id"])).select("id", "_text", "paths")
    return map_batches(rows, read, f"anchor long, window long, id {kind}, start int")


def remove_repeats(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text", anchor: int = ANCHOR) -> DataFrame:
    """Remove every word that a repeated window of ``width`` words covers, unless it is the window's first occurrence.

    Words are what stands between ASCII white space. Occurrences are ordered by
    id, then by position; all are judged on the input texts. Returns one row for
    each input row: ``id_col``, ``n_words``, ``n_removed`` and ``text``, the kept
    words joined by single spaces. A null text has no words. A null id comes
    before all others. Rows that repeat an id count as one place, so equal rows
    do not remove each other's words.
    """
    source = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("_text"))
    spans = repeated_spans(source, width, min(anchor, width)).groupBy(F.col("id").alias("_id")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batch: pa.RecordBatch) -> dict:
        counts, removed, texts = [], [], []
        for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            words = (text or b"").split()
            if found:
                edges = np.zeros(len(words) + 1, np.int64)
                for k, step in (("start", 1), ("end", -1)):
                    np.add.at(edges, np.minimum([s[k] for s in found], len(words)), step)
                kept = [w for w, covered in zip(words, np.cumsum(edges)) if not covered]
            else:
                kept = words
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept).decode())
        return {id_col: batch.column(0), "n_words": counts, "n_removed": removed, "text": texts}

    rows = source.join(spans, source["id"].eqNullSafe(spans["_id"]), "left").select("id", "_text", "spans")
    return map_batches(rows, cut, f"`{id_col}` {dict(docs.dtypes)[id_col]}, n_words long, n_removed long, text string")
