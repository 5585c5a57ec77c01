"""Compression of vectors to one byte for each part (product quantisation), exact in whole numbers.

Vectors are cut into parts, and each part is written as the index of its nearest
codebook entry. Codebooks are fitted by rounds of assigning all parts and moving
each entry to the mean of its parts. To skip most searches, each part keeps a
lower bound of its distance to all entries but its own, with the round in which
the bound was measured. As all earlier codebooks are kept, the bound is lowered
by how far the entries have moved since then on the whole, which is less than
the sum of their moves, as entries turn back and forth. Only parts whose own
entry is not surely the nearest are compared with all entries again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import map_batches
from stratus.workspace import fresh_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vector components become whole numbers of this fraction.
SCALE = 1024
#: Components of this size or more are treated as infinite: their squares would not fit 64 bits.
LARGEST = 2.0**17
#: Up to this size, products of whole numbers add up exactly as floats, which is faster.
_EXACT = 1 << 21


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number points to all entries."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if largest < _EXACT else np.int64
    points, entries = points.astype(kind), entries.astype(kind)
    return (points**2).sum(1)[:, None] - 2 * (points @ entries.T) + (entries**2).sum(1)


def displacements(then: np.ndarray, now: np.ndarray) -> np.ndarray:
    """For each entry, how far at most any other entry is from where it was, rounded up."""
    moved = np.ceil(np.sqrt(((now - then) ** 2).sum(1).astype(float))) + 1
    order = np.argsort(moved)
    others = np.full(len(moved), moved[order[-1]])
    others[order[-1]] = moved[order[-2]] if len(moved) > 1 else 0
    return others


class PartCodes:
    """Nearest entries of one part of many vectors, kept from round to round.

    ``code``: index of the entry; ``bound``: whole number below the distance to
    every other entry in round ``stamp``; ``distance``: squared distance to the
    own entry after the last call of :meth:`assign`.
    """

    def __init__(self, code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> None:
        self.code, self.bound, self.stamp = code.astype(np.int64), bound.astype(np.int64), stamp.astype(np.int64)

    @classmethod
    def unknown(cls, n: int) -> PartCodes:
        return cls(np.zeros(n), np.full(n, -1), np.zeros(n))

    def assign(self, points: np.ndarray, history: list[np.ndarray]) -> int:
        """Find the nearest entry of the last codebook for each point, the lowest of equals.

        ``history`` holds the codebooks of all rounds. Returns how many points
        had to be compared with all entries.
        """
        entries, now = history[-1], len(history) - 1
        moved = np.stack([displacements(then, entries) for then in history])
        self.distance = ((points - entries[self.code]) ** 2).sum(1)
        least = self.bound - moved[self.stamp, self.code]
        unsure = np.flatnonzero((least <= 0) | (least**2 <= self.distance))
        if len(unsure):
            found = squared_distances(points[unsure], entries)
            code, rows = found.argmin(1), np.arange(len(unsure))
            self.code[unsure], self.distance[unsure], self.stamp[unsure] = code, found[rows, code], now
            if len(entries) > 1:
                found[rows, code] = found.max() + 1
                self.bound[unsure] = np.floor(np.sqrt(found.min(1).astype(float))) - 1
            else:
                self.bound[unsure] = np.iinfo(np.int32).max
        return len(unsure)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), pa.array(values.ravel().astype(np.int32)))


def _cuts(width: int, parts: int) -> list[slice]:
    edges = [width * i // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


class Codebooks:
    """The codebooks of all parts in all rounds."""

    def __init__(self, first: np.ndarray, parts: int) -> None:
        self.cuts = _cuts(first.shape[1], parts)
        self.history = [[first[:, cut].copy()] for cut in self.cuts]

    def assign(self, rows: DataFrame, folder: str) -> DataFrame:
        """Write ``rows`` with codes for the last codebooks to a folder and read them back."""
        cuts, history = self.cuts, self.history

        def assign(batch: pa.RecordBatch) -> dict:
            points, (codes, bounds, stamps) = _matrix(batch.column("point"), batch.num_rows), (_matrix(batch.column(c), batch.num_rows) for c in ("codes", "bounds", "stamps"))
            parts = [PartCodes(codes[:, p], bounds[:, p], stamps[:, p]) for p in range(len(cuts))]
            for part, cut, books in zip(parts, cuts, history):
                part.assign(points[:, cut], books)
            made = {name: _lists(np.stack([getattr(part, name[:-1]) for part in parts], 1)) for name in ("codes", "bounds", "stamps")}
            return {**{c: batch.column(c) for c in ("id", "label", "point")}, **made, "error": sum(part.distance for part in parts).astype(np.int64)}

        kinds = dict(rows.dtypes)
        map_batches(
            rows.select("id", "label", "point", "codes", "bounds", "stamps"),
            assign,
            f"id {kinds['id']}, label {kinds['label']}, point array<int>, codes array<int>, bounds array<int>, stamps array<int>, error long",
        ).write.parquet(folder)
        return rows.sparkSession.read.parquet(folder)

    def move(self, coded: DataFrame) -> None:
        """Add codebooks with each entry at the mean of its parts, rounded down; unused entries stay.

        Tasks add up their parts; the driver receives one number for each
        component of the codebooks.
        """
        cuts, entries = self.cuts, len(self.history[0][0])
        width = cuts[-1].stop + 1

        def add_up(batch: pa.RecordBatch) -> dict:
            points, codes = _matrix(batch.column("point"), batch.num_rows), _matrix(batch.column("codes"), batch.num_rows)
            sums, counts = np.zeros((entries, width - 1), np.int64), np.zeros((len(cuts), entries), np.int64)
            for p, cut in enumerate(cuts):
                np.add.at(sums[:, cut], codes[:, p], points[:, cut])
                counts[p] = np.bincount(codes[:, p], minlength=entries)
            values = np.concatenate([sums.ravel(), counts.ravel()])
            used = np.flatnonzero(values)
            return {"cell": used, "value": values[used]}

        found = map_batches(coded.select("point", "codes"), add_up, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
        values = np.zeros(entries * (width - 1) + len(cuts) * entries, np.int64)
        values[found["cell"]] = found["value"]
        sums, counts = values[: entries * (width - 1)].reshape(entries, -1), values[entries * (width - 1) :].reshape(len(cuts), -1)
        for books, cut, count in zip(self.history, cuts, counts):
            means = sums[:, cut] // np.maximum(count, 1)[:, None]
            books.append(np.where(count[:, None] > 0, means, books[-1]))


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components, as decimal numbers with commas between, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Vectors as whole numbers (``id``, ``label``, ``point``), without those that hold nulls or infinities."""
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)) & ~F.isnan(x))
    point = F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).try_cast("int"))
    return rows.where(F.col(vector_col).isNotNull() & usable).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), point.alias("point"))


def compress_vectors(
    rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, list[np.ndarray]]:
    """Fit codebooks to all vectors and write each vector as the indexes of its nearest entries.

    The codebooks start as the vectors with the smallest ids (null ids last,
    equal ones by their vectors). Returns the coded vectors (``id_col``,
    ``label_col``, ``codes`` and ``error``, the squared distance to what the
    codes stand for, in units of 1/1024) and the codebook of each part.

    Left out are vectors that are null or empty, that hold nulls, infinities or
    components of 131,072 or more, and those whose length differs from the
    length of the first. A length that cannot be divided gives parts that differ
    by one. Repeated rows count each. Without any vector, the codebooks are
    empty too. Each round is written to the shared checkpoint folder, so lost
    executors cost a part of one round only.
    """
    spark = rows.sparkSession
    points = whole_vectors(rows, id_col, vector_col, label_col).where(F.size("point") > 0)
    first = points.orderBy(F.col("id").asc_nulls_last(), "point").limit(1).collect()
    width = len(first[0].point) if first else 0
    points = points.where(F.size("point") == width)
    start = [r.point for r in points.orderBy(F.col("id").asc_nulls_last(), "point").limit(entries).collect()]
    if not start:
        empty = points.select(F.col("id").alias(id_col), F.col("label").alias(label_col), F.col("point").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty, [np.empty((0, 0), np.int64)] * parts
    books, folder = Codebooks(np.array(start, np.int64), parts), fresh_dir(spark, "vector-codes")

    def all_parts(value: int):
        return F.array_repeat(F.lit(value), parts)

    coded = points.select("*", all_parts(0).alias("codes"), all_parts(-1).alias("bounds"), all_parts(0).alias("stamps"))
    for number in range(rounds + 1):
        coded = books.assign(coded, f"{folder}/{number}")
        if number < rounds:
            books.move(coded)
    return coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "codes", "error"), [x[-1] for x in books.history]
