"""Words of a text and hashes of runs of words, computed on UTF-8 bytes with numpy.

Splitting UTF-8 bytes on white space gives the words between ASCII white-space
characters; lower-casing bytes changes A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Powers:
    """Powers of the rolling multiplier and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, _MULTIPLIER)])
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE)])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """A 64-bit hash for each run of consecutive words from a start to an end.

    The hash depends on the words and their order, not on their position.
    """
    up, down = _POWERS.get(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words; empty if there are fewer words."""
    if len(hashes) < width:
        return np.empty(0, np.uint64)
    return run_hashes(hashes, slice(0, len(hashes) - width + 1), slice(width, None))


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a lower-cased text.

    A text of fewer words is one shingle; a text without words, or none, has no shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(width, len(words))))


def utf8(column: str) -> Column:
    """The UTF-8 bytes of a text column."""
    return F.col(column).cast("string").cast("binary")


def map_batches(rows: DataFrame, convert, schema: str) -> DataFrame:
    """Apply ``convert(batch) -> {column: values}`` to each Arrow batch of ``rows``.

    ``schema`` is a DDL string that names and types the columns of the result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = convert(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], f.type) if not isinstance(made[f.name], pa.Array) else made[f.name].cast(f.type) for f in arrow],
                    schema=arrow,
                )

    return rows.mapInArrow(run, schema)
