"""How filters interact: what each one removes in every order of application, and its fair share.

All that matters about a set (coalition) of filters is how many documents it
removes. With n filters there are 2**n such counts. The step of a filter in an
order removes the difference between two of them. Its Shapley value, the mean
over all orders, is the exact solution of a least-squares problem: the additive
function of the filters that fits all coalitions best, weighted by the Shapley
kernel, and fits the whole set exactly.
"""

from __future__ import annotations

import json
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.workspace import checkpoint_root


def shapley_weights(filters: int) -> list[list[Fraction]]:
    """For each filter, the weight of each coalition's removals in the filter's Shapley value.

    Coalitions are numbered by their bits. Solves the normal equations of the
    kernel-weighted fit, with one more row and unknown for the condition that
    the values add up to the removals of the whole set, by elimination in
    fractions. The right-hand side keeps one column for each coalition.
    """
    everyone = 2**filters - 1
    rows = [[Fraction(0)] * (filters + 1 + everyone + 1) for _ in range(filters + 1)]
    for coalition in range(1, everyone):
        members = [i for i in range(filters) if coalition >> i & 1]
        kernel = Fraction(filters - 1, comb(filters, len(members)) * len(members) * (filters - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += kernel
            rows[i][filters + 1 + coalition] += kernel
    for i in range(filters):
        rows[i][filters] = rows[filters][i] = Fraction(1)
    rows[filters][filters + 1 + everyone] = Fraction(1)
    for at in range(filters + 1):
        pivot = next(r for r in range(at, filters + 1) if rows[r][at])
        rows[at], rows[pivot] = rows[pivot], rows[at]
        rows[at] = [x / rows[at][at] for x in rows[at]]
        for r in range(filters + 1):
            if r != at and rows[r][at]:
                rows[r] = [x - rows[r][at] * y for x, y in zip(rows[r], rows[at])]
    return [row[filters + 1 :] for row in rows[:filters]]


def later_copies(docs: DataFrame, id_col: str = "doc_id", digest_col: str = "digest") -> DataFrame:
    """``docs`` with ``copied``: whether a row with the same digest has a smaller id.

    Null ids count as greater than all others. Rows that repeat an id are no
    copies of each other. The first id of each digest is found by a partial
    aggregation and joined back on digest and id, so no task handles all copies
    of one text.
    """
    first = docs.groupBy(F.col(digest_col).alias("_digest")).agg(F.min(id_col).alias("_first"))
    same = (F.col(digest_col) == F.col("_digest")) & F.col(id_col).eqNullSafe(F.col("_first"))
    return docs.join(first, same, "left").withColumn("copied", F.col("_digest").isNull()).drop("_digest", "_first")


def coalition_removals(docs: DataFrame, failures: dict[str, Column], counted: dict[str, Column], part: Column) -> DataFrame:
    """One row for each part and coalition of filters with what the coalition removes.

    Columns: ``part``, ``coalition`` (bits in the order of ``failures``),
    ``documents`` (all of the part), ``removed``, and for each name of
    ``counted`` the number of removed documents for which its condition holds.
    A null condition counts as false.
    """
    names = list(counted)
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    sums = [F.count(F.when(condition, 1)).alias(name) for name, condition in counted.items()]
    kinds = docs.groupBy(part.alias("part"), mask.alias("mask")).agg(F.count(F.lit(1)).alias("documents"), *sums)
    each = kinds.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(failures) - 1))))
    hit = F.col("mask").bitwiseAND(F.col("coalition")) != 0

    def removed(column: str) -> Column:
        return F.sum(F.when(hit, F.col(column)).otherwise(0))

    return each.groupBy("part", "coalition").agg(
        removed("documents").alias("removed"), *[removed(n).alias(n) for n in names], F.sum("documents").alias("documents")
    )


def audit_filters(docs: DataFrame, failures: dict[str, Column], counted: dict[str, Column], part: Column) -> DataFrame:
    """What each filter does at each step of every order in which the filters can be applied.

    ``failures`` maps one-letter names of filters to the condition under which a
    document fails, ``counted`` maps names to conditions whose losses are counted
    at each step, and ``part`` splits the documents. Returns one row for each
    part, ``filter_order`` and ``step`` (from 1), zeros included:

    * ``kept``: documents left after the step; ``removed``: those it removes
    * ``redundant``: documents that fail its filter but were removed before
    * ``unique_fails``: documents that fail its filter and no other
    * ``<name>_lost`` for each name of ``counted``: the removed ones among them
    * ``shapley``: what the filter removes, summed over all orders

    An empty table gives no rows. Repeated rows count each. The size of the
    result grows with the number of parts, not of documents; n filters have n!
    orders, so this is for a handful of filters.
    """
    n = len(failures)
    everyone = 2**n - 1
    removals = coalition_removals(docs, failures, counted, part)
    values = ["removed", *counted]
    table = removals.groupBy("part").agg(
        F.max("documents").alias("documents"), F.sort_array(F.collect_list(F.struct("coalition", *values))).alias("by_coalition")
    )
    weights = [[int(w * factorial(n)) for w in row] for row in shapley_weights(n)]
    steps = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            name = "".join(list(failures)[j] for j in order)
            steps.append({"filter_order": name, "step": step, "filter": i, "own": 1 << i, "others": everyone ^ 1 << i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    fields = "filter_order string, step int, filter int, own int, others int, before int, after int"
    plan = F.from_json(F.lit(json.dumps(steps)), f"array<struct<{fields.replace(' ', ':')}>>".replace(",:", ","))

    def of(coalition: str | int, value: str = "removed") -> Column:
        at = F.lit(coalition) if isinstance(coalition, int) else F.col(f"s.{coalition}")
        return F.get("by_coalition", at)[value]

    total = [sum((F.lit(w) * of(c) for c, w in enumerate(row) if w), F.lit(0)) for row in weights]
    shares = table.withColumn("shares", F.array(*total))
    return shares.select("*", F.explode(plan).alias("s")).select(
        "part",
        "s.filter_order",
        "s.step",
        (F.col("documents") - of("after")).alias("kept"),
        (of("after") - of("before")).alias("removed"),
        (of("own") - of("after") + of("before")).alias("redundant"),
        (of(everyone) - of("others")).alias("unique_fails"),
        *[(of("after", name) - of("before", name)).alias(f"{name}_lost") for name in counted],
        F.get("shares", F.col("s.filter")).cast("long").alias("shapley"),
    )


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Small columns that text filters need, written once to the shared checkpoint folder.

    ``id_col``, the columns of ``keep``, ``words`` and ``distinct_words``
    (between white space, as written), ``capitals`` (A-Z), ``chars`` (code
    points), ``symbols`` (whether any of ``#$%&*|`` occurs) and ``digest`` (of
    the text). A null text is read as an empty one.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(id_col, *keep, text.alias("_text"))
    words = F.array_remove(F.split("_text", "[ \\t-\\r]+"), "")
    return rows.withColumn("_words", words).select(
        id_col,
        *keep,
        F.size("_words").alias("words"),
        F.size(F.array_distinct("_words")).alias("distinct_words"),
        (F.length("_text") - F.length(F.translate("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("capitals"),
        F.length("_text").alias("chars"),
        F.col("_text").rlike("[#$%&*|]").alias("symbols"),
        F.unhex(F.sha2("_text", 256)).alias("digest"),
    ).checkpoint()
