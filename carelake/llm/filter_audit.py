"""Audit how quality filters interact when they run one after another.

A document is described by the set of filters that it fails, so a coalition of
filters removes every document that fails one of them. What each coalition
removes is tabulated once; all else follows from that table. The step of a
filter after others removes the difference between two coalitions. A filter's
fair share over all orders (its Shapley value) is the exact solution of a least
squares problem: shares whose sums come closest to what the coalitions remove,
weighted by the Shapley kernel, and add up to what all filters remove together.

Documents are read once and shrink to one slim row each before any shuffle.
Null texts are empty. A null ``doc_id`` is smaller than none, so it never makes
or marks a repeated text; rows that repeat a ``doc_id`` are no copies of each
other. Documents without a label row count as neither good nor toxic. An empty
table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAPS = r"[\x20\x09-\x0D]+"
#: Fewest words, least percentage of distinct words, greatest percentage of capitals.
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 3
FILTERS = "ABCDE"
TALLIES = ("removed", "good", "toxic")


def text_failures() -> dict[str, Column]:
    """Failure conditions of the filters that look at one text, a column ``text``."""
    words = F.array_remove(F.split("text", WORD_GAPS), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": n_words < LEAST_WORDS,
        "B": n_distinct * 100 < n_words * LEAST_DISTINCT,
        "C": F.regexp_count("text", F.lit("[A-Z]")) * 100 > F.length("text") * MOST_CAPITALS,
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed`` per document: bit i of ``failed`` is set if it fails filter i.

    The last filter fails a text that a smaller ``doc_id`` has as well. Only the
    least ``doc_id`` of each text is looked up, by text and id together, so a
    text with very many copies is spread over all tasks.
    """
    bits = reduce(Column.__add__, (F.when(fails, 1 << i).otherwise(0)
                                   for i, fails in enumerate(text_failures().values())))
    slim = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "part", F.sha2("text", 256).alias("digest"), bits.alias("failed"))
    first = slim.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return slim.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(repeated, 1 << len(text_failures())).otherwise(0)).alias("failed"))


def shapley_weights(n: int) -> np.ndarray:
    """For each of ``n`` filters, n! times the weight of each coalition's value in its Shapley value.

    The weights solve the kernel-weighted normal equations, under the condition
    that the shares add up to the value of the full coalition, in exact fractions.
    """
    full = (1 << n) - 1
    member = [[s >> i & 1 for i in range(n)] for s in range(full + 1)]
    kernel = [Fraction(0)] + [Fraction(n - 1, comb(n, sum(m)) * sum(m) * (n - sum(m))) if sum(m) < n else Fraction(0)
                              for m in member[1:]]
    # Unknowns: n shares and the multiplier of the condition; one right-hand side per coalition.
    rows = [[sum(k * m[i] * m[j] for k, m in zip(kernel, member)) for j in range(n)] + [Fraction(1)]
            + [k * m[i] for k, m in zip(kernel, member)] for i in range(n)]
    rows.append([Fraction(1)] * n + [Fraction(0)] + [Fraction(int(s == full)) for s in range(full + 1)])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i])]
    return np.array([[int(x * factorial(n)) for x in rows[i][n + 1:]] for i in range(n)], dtype="int64")


def coalition_removals(failures: DataFrame, n: int) -> DataFrame:
    """Per ``part``, arrays over all 2**n coalitions of filters: how many documents each removes,
    and how many ``good`` and ``toxic`` ones. Coalition 0 holds the totals of the part instead."""
    cells = failures.groupBy("part", "failed").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    hit = [F.lit(True)] + [F.col("failed").bitwiseAND(s) != 0 for s in range(1, 1 << n)]
    return cells.groupBy("part").agg(*(
        F.array(*(F.coalesce(F.sum(F.when(h, F.col(c))), F.lit(0)) for h in hit)).alias(c) for c in TALLIES))


def audit_orders(removals: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of ``filters``, per part, from ``coalition_removals``."""
    n = len(filters)
    orders = list(permutations(range(n)))
    own = np.array(orders)
    after = np.cumsum(1 << own, axis=1)
    before = after - (1 << own)
    names = np.repeat(["".join(filters[i] for i in order) for order in orders], n)
    weights, full = shapley_weights(n), (1 << n) - 1

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for parts in batches:
            for part in parts.itertuples(index=False):
                total = part.removed[0]
                value = {c: np.array(getattr(part, c), dtype="int64") for c in TALLIES}
                for counts in value.values():
                    counts[0] = 0
                step = {c: (v[after] - v[before]).ravel() for c, v in value.items()}
                removed = value["removed"]
                yield pd.DataFrame({
                    "part": part.part, "filter_order": names, "step": np.tile(np.arange(1, n + 1), len(orders)),
                    "kept": total - removed[after].ravel(), "removed": step["removed"],
                    "redundant": removed[1 << own].ravel() - step["removed"],
                    "unique_fails": (removed[full] - removed[full - (1 << own)]).ravel(),
                    "good_lost": step["good"], "toxic_lost": step["toxic"],
                    "shapley": (weights @ removed)[own].ravel()})

    return removals.mapInPandas(audit, "part string, filter_order string, step int, kept long, removed long, "
                                "redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What the five filters remove from ``docs`` in every order, per language."""
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    failures = failed_filters(docs).join(known, "doc_id", "left")
    return audit_orders(coalition_removals(failures, len(FILTERS)))


def filter_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept, removed, redundant and wrongly lost documents at each step of all 120 filter orders."""
    return filter_interactions(spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/labels.parquet"))
