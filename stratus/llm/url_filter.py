"""URL rules looked up in a sorted array of digests.

A rule is a host with a path prefix, written ``host/path``, and a verdict. The
rules are stored as one file: 64-bit digests in ascending order, the full
strings behind them and their verdicts. Every executor gets a copy through
Spark's file distribution and maps it into memory, so lookups are binary
searches on shared pages, and the full string confirms each match.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest, xxh64_intdigest

from stratus.llm.side_files import distribute, local_copy
from stratus.llm.text import map_batches

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX_RULES = 2_000_000


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def pack_rules(rules: list[tuple[str, str]]) -> bytes:
    """The bytes of an index over ``(rule, verdict)`` pairs: counts, digests, ends of the entries, entries."""
    ordered = sorted((xxh64_intdigest(rule.encode()), rule.encode(), verdict.encode()) for rule, verdict in rules)
    entries = [rule + b"\0" + verdict for _, rule, verdict in ordered]
    ends = np.cumsum([0, *map(len, entries)], dtype=np.int64)
    return b"".join(
        [
            np.int64(len(entries)).tobytes(),
            np.array([digest for digest, _, _ in ordered], np.uint64).tobytes(),
            ends.tobytes(),
            *entries,
        ]
    )


class RuleIndex:
    """A packed index mapped into memory."""

    def __init__(self, path: str) -> None:
        n = int(np.fromfile(path, np.int64, 1)[0])
        self.digests = np.memmap(path, np.uint64, "r", 8, n) if n else np.empty(0, np.uint64)
        self.ends = np.memmap(path, np.int64, "r", 8 + 8 * n, n + 1)
        self.entries = np.memmap(path, np.uint8, "r", 16 + 16 * n) if n else np.empty(0, np.uint8)

    def find(self, names: list[str]) -> dict[int, str]:
        """Verdicts by position in ``names``, for those names that are rules."""
        probes = np.fromiter((xxh64_intdigest(x.encode()) for x in names), np.uint64, len(names))
        at = np.searchsorted(self.digests, probes)
        found = {}
        for i in np.flatnonzero(np.take(self.digests, at, mode="clip") == probes) if len(self.digests) else ():
            k = int(at[i])
            while k < len(self.digests) and self.digests[k] == probes[i]:
                rule, _, verdict = self.entries[self.ends[k] : self.ends[k + 1]].tobytes().partition(b"\0")
                if rule == names[i].encode():
                    found[int(i)] = verdict.decode()
                    break
                k += 1
        return found


@lru_cache(maxsize=64)
def _open(path: str) -> RuleIndex:
    return RuleIndex(path)


def _candidates(host: str, path: str, lengths: list[int], longest: int) -> list[str]:
    """Every string that a matching rule can have: the host and its parent domains, with prefixes of the path.

    Hosts of more than ``longest`` characters are in no rule and are left out.
    """
    first = max(0, len(host) - longest)
    hosts = [] if first else [host]
    hosts += [host[i + 1 :] for i in range(max(0, first - 1), len(host)) if host[i] == "."]
    return [h + path[:k] for h in hosts for k in lengths if k <= len(path)]


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow", index_rules: int = INDEX_RULES) -> DataFrame:
    """Judge every row's URL by the longest rule that fits it.

    ``rules`` has the columns ``rule`` (``host/path``; hosts in any case) and
    ``verdict``. A rule fits its host and all subdomains if the URL's path
    starts with the rule's path. Returns ``id_col``, ``host``, ``path``,
    ``rule`` and ``verdict``, one row for each input row; other columns are
    left behind. Without a fitting rule, ``rule`` is null and ``verdict`` is
    ``default``. A null URL, or one without ``://``, has an empty host and path.
    Of rules that are repeated with different verdicts, the verdict that sorts
    last holds (``block`` over ``allow``); rules with a null are ignored.

    Rule sets of more than ``index_rules`` rows are spread over several index
    files that are probed one after another, so neither the driver nor an
    executor holds more than one index's rules in memory.
    """
    host, path = (F.regexp_extract("rule", r"(?s)^([^/]*)(.*)$", k) for k in (1, 2))
    cleaned = rules.where("rule IS NOT NULL AND verdict IS NOT NULL").select(F.concat(F.translate(host, UPPER, LOWER), path).alias("rule"), "verdict", F.length(path).alias("path_length"))
    distinct = cleaned.groupBy("rule", "path_length").agg(F.max("verdict").alias("verdict"))
    n = distinct.count()
    lengths = sorted(r[0] for r in distinct.select("path_length").distinct().collect())
    longest = distinct.agg(F.max(F.length("rule") - F.col("path_length"))).first()[0] or 0
    blocks = -(-n // index_rules)
    names = []
    for block in range(blocks):
        part = distinct.where(F.pmod(F.xxhash64("rule"), F.lit(blocks)) == block)
        payload = pack_rules([(r.rule, r.verdict) for r in part.select("rule", "verdict").collect()])
        names.append(f"url-rules-{xxh64_hexdigest(payload)}.bin")
        distribute(pages.sparkSession, names[-1], [payload])

    def judge(batch: pa.RecordBatch) -> dict:
        hosts, paths = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        probes, owners = [], []
        for i, (h, p) in enumerate(zip(hosts, paths)):
            found = _candidates(h, p, lengths, longest) if h else []
            probes += found
            owners += [i] * len(found)
        best: dict[int, tuple[int, str, str]] = {}
        for name in names:
            for k, verdict in _open(local_copy(name)).find(probes).items():
                best[owners[k]] = max(best.get(owners[k], (0, "", "")), (len(probes[k]), probes[k], verdict))
        rows = range(batch.num_rows)
        return {
            id_col: batch.column(0),
            "host": batch.column(1),
            "path": batch.column(2),
            "rule": [best[i][1] if i in best else None for i in rows],
            "verdict": [best[i][2] if i in best else default for i in rows],
        }

    parts = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    return map_batches(parts, judge, f"`{id_col}` {dict(pages.dtypes)[id_col]}, host string, path string, rule string, verdict string")
