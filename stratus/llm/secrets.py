"""Secrets in texts: known patterns, and random-looking strings told apart by character Markov models."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import map_batches

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
SHORTEST = 16
#: Natural logarithm of how much likelier a string must be under the model of random strings.
LIKELIER = 12.0

_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_KEYWORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_CODES = np.full(256, len(ALPHABET), np.int64)
_CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))
_WIDTH = len(ALPHABET) + 1


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of assigned secrets, access keys and long hexadecimal strings, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(*m.span(), 0) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 8]
    for run in _STRING.finditer(text):
        a, b = run.span()
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text, a, b) if len(m[0]) >= 16]
        found += [(*m.span(), 2) for m in _HEX.finditer(text, a, b)]
    return [(a, b, ("assign", "access", "hex")[k]) for a, b, k in sorted(found, key=lambda x: (x[0], x[2]))]


def transitions(strings: list[str]) -> np.ndarray:
    """Counts of neighbouring characters in the strings, their ends included."""
    codes = _CODES[np.frombuffer((" " + " ".join(strings) + " ").encode("ascii", "replace"), np.uint8)]
    return np.bincount(codes[:-1] * _WIDTH + codes[1:], minlength=_WIDTH**2)


class MarkovModels:
    """First-order models of random strings and of ordinary identifiers."""

    def __init__(self, secret: np.ndarray, ordinary: np.ndarray) -> None:
        def logs(counts: np.ndarray) -> np.ndarray:
            table = counts.reshape(_WIDTH, _WIDTH) + 0.5
            return np.log(table / table.sum(1, keepdims=True))

        self.ratios = (logs(secret) - logs(ordinary)).ravel()

    def score(self, string: str) -> float:
        """Log-likelihood ratio of a string: positive if it looks random."""
        codes = _CODES[np.frombuffer(f" {string} ".encode("ascii", "replace"), np.uint8)]
        return float(self.ratios[codes[:-1] * _WIDTH + codes[1:]].sum())


def train_models(samples: DataFrame) -> MarkovModels:
    """Fit both models to labelled samples: ``sample`` (string) and ``secret`` (boolean), any number of rows.

    Rows with a null are ignored. The driver receives the counts of character
    pairs, whose number the alphabet bounds.
    """

    def count(batch: pa.RecordBatch) -> dict:
        strings, labels = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        tables = [transitions([s for s, secret in zip(strings, labels) if secret is wanted]) for wanted in (False, True)]
        pairs = [np.flatnonzero(t) for t in tables]
        return {
            "secret": np.repeat([False, True], [len(p) for p in pairs]),
            "pair": np.concatenate(pairs),
            "n": np.concatenate([t[p] for t, p in zip(tables, pairs)]),
        }

    rows = samples.select("sample", "secret").where("sample IS NOT NULL AND secret IS NOT NULL")
    counts = map_batches(rows, count, "secret boolean, pair long, n long").groupBy("secret", "pair").agg(F.sum("n").alias("n")).collect()
    tables = np.zeros((2, _WIDTH**2))
    for r in counts:
        tables[int(r.secret), r.pair] = r.n
    return MarkovModels(tables[1], tables[0])


def scan_text(text: str, models: MarkovModels, likelier: float = LIKELIER) -> list[tuple[int, int, str]]:
    """All secrets of a text: start, end and kind, ``random`` for those that only the models find."""
    known, found, at, covered = known_spans(text), [], 0, 0
    for m in _STRING.finditer(text):
        # Both lists go by start, so known secrets that begin before this string ends are passed once.
        while at < len(known) and known[at][0] < m.end():
            covered = max(covered, known[at][1])
            at += 1
        if covered <= m.start() and models.score(m[0]) >= likelier:
            found.append((*m.span(), "random"))
    return sorted(known + found, key=lambda s: s[0]) if found else known


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[SECRET]") -> str:
    """The text with each run of overlapping spans replaced by ``mark``."""
    made, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            made += [text[at:start], mark]
        at = max(at, end)
    return "".join([*made, text[at:]])


def scan_secrets(docs: DataFrame, models: MarkovModels, id_col: str = "doc_id", text_col: str = "text", likelier: float = LIKELIER) -> DataFrame:
    """Find secrets in every text.

    Returns one row for each input row: ``id_col``, ``spans`` (``start`` and
    ``end`` in characters, end exclusive, and ``kind``: ``assign``, ``access``,
    ``hex`` or ``random``) and ``redacted``, the text with secrets replaced,
    or null if it has none. Spans of different kinds may overlap. A null text
    is read as an empty one.
    """

    def scan(batch: pa.RecordBatch) -> dict:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        found = [scan_text(t, models, likelier) for t in texts]
        return {
            id_col: batch.column(0),
            "spans": [[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found],
            "redacted": [redact(t, spans) if spans else None for t, spans in zip(texts, found)],
        }

    schema = f"`{id_col}` {dict(docs.dtypes)[id_col]}, spans array<struct<start:int,end:int,kind:string>>, redacted string"
    return map_batches(docs.select(id_col, F.col(text_col).cast("string")), scan, schema)
