"""Packing of documents into training sequences of several permitted lengths.

Best fit with variable capacities: the longest waiting piece opens a sequence;
for each permitted length the sequence is filled on trial with the longest
pieces that still fit, and the length with the least cost per token is opened.
At the end each sequence shrinks to the shortest permitted length that holds
its pieces.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import map_batches
from stratus.llm.tokens import word_tokens
from stratus.workspace import checkpoint_root

LENGTHS = (1024, 2048, 4096, 8192)
GROUP_DOCUMENTS = 4096


def sequence_cost(length: int, longest: int) -> float:
    """Relative cost of training on one sequence: linear layers, and attention that grows with the square."""
    return length * (1 + 0.1 * length / longest)


def _fill(waiting: dict[int, int], sizes: list[int], length: int) -> list[int]:
    """Sizes of the pieces that best fit puts into a sequence: the longest first, then always the longest that fits.

    ``waiting`` counts the pieces of each size; ``sizes`` lists its keys in ascending order.
    """
    taken, used, at, room = [], Counter(), len(sizes) - 1, length
    while at >= 0:
        at = min(at, bisect_right(sizes, room) - 1)
        while at >= 0 and waiting[sizes[at]] == used[sizes[at]]:
            at -= 1
        if at >= 0:
            taken.append(sizes[at])
            used[sizes[at]] += 1
            room -= sizes[at]
    return taken


def pack_sizes(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of the given sizes, all from 1 to the longest permitted length.

    Returns for each piece the number of its sequence and its offset there, and
    for each sequence its length.
    """
    lengths = tuple(sorted(lengths))
    pieces = {}
    for i, size in enumerate(sizes.tolist()):
        pieces.setdefault(size, []).append(i)
    waiting = {size: len(x) for size, x in pieces.items()}
    distinct = sorted(waiting)
    sequence, offset, chosen = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    while distinct:
        trials = []
        for length in lengths:
            if length >= distinct[-1]:
                taken = _fill(waiting, distinct, length)
                trials.append((sequence_cost(length, lengths[-1]) / sum(taken), length, taken))
        at = 0
        for size in min(trials)[2]:
            piece = pieces[size].pop()
            sequence[piece], offset[piece] = len(chosen), at
            at += size
            waiting[size] -= 1
            if not waiting[size]:
                distinct.remove(size)
        chosen.append(next(x for x in lengths if x >= at))
    return sequence, offset, np.array(chosen, np.int64)


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_tokens``: the ids of each text and one end id; a null text has the end id only."""

    def count(batch) -> dict:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        return {id_col: batch.column(0), "n_tokens": word_tokens(tokenizer_file).lengths(texts) + 1}

    return map_batches(docs.select(id_col, F.col(text_col).cast("string")), count, f"`{id_col}` {dict(docs.dtypes)[id_col]}, n_tokens long")


def pack_documents(counts: DataFrame, lengths: tuple[int, ...] = LENGTHS, id_col: str = "doc_id", size_col: str = "n_tokens", group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Assign documents, given by their token counts, to training sequences.

    A document longer than the longest permitted length is cut into pieces of
    that length and a rest; all others stay whole. Returns one row for each
    piece: ``id_col``, ``piece`` and ``piece_start`` (its number and first token
    in the document), ``n_tokens``, ``sequence`` (an id that is unique in the
    result), ``sequence_length`` and ``sequence_start`` (the piece's first
    token there). Repeated rows are packed each for itself. Rows without a
    token count, or with none, have nothing to pack and are left out.

    Documents are packed in groups of about ``group_documents``, dealt by a
    hash, so groups stay small however many documents there are and however
    often an id is repeated. An empty table gives an empty result.
    """
    checkpoint_root(counts.sparkSession)
    longest = max(lengths)
    rows = counts.select(F.col(id_col).alias("id"), F.col(size_col).cast("long").alias("size")).where("size > 0")
    # The rows' numbers spread the copies of a repeated id over the groups.
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    groups = max(1, -(-rows.count() // group_documents))
    kind = dict(counts.dtypes)[id_col]

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("id", "ascending")])
        size = table["size"].to_numpy()
        pieces = -(-size // longest)
        owner = np.repeat(np.arange(len(size)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        tokens = np.minimum(size[owner] - piece * longest, longest)
        sequence, offset, chosen = pack_sizes(tokens, lengths)
        return pa.table(
            {
                id_col: table["id"].take(pa.array(owner)),
                "piece": piece,
                "piece_start": piece * longest,
                "n_tokens": tokens,
                "sequence": (key[0].as_py() << 32) + sequence,
                "sequence_length": chosen[sequence],
                "sequence_start": offset,
            }
        )

    grouped = rows.withColumn("group", F.pmod(F.xxhash64("id", "size", "row"), F.lit(groups))).select("group", "id", "size").groupBy("group")
    return grouped.applyInArrow(pack, f"`{id_col}` {kind}, piece long, piece_start long, n_tokens long, sequence long, sequence_length long, sequence_start long")
