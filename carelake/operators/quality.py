"""Data-quality checks as DataFrames of failures.

A suite reads each table once: its key checks (unique, unique combination,
accepted values) are the grouping sets of one aggregation, which also counts the
rows that fail row-level checks (not-null, accepted range). Nothing but counts
leaves the executors, so a suite scales with its tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).count().where("count > 1"))


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Composite keys occurring more than once; NULLs group together."""
    return df.groupBy(*cols).count().where("count > 1")


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Non-NULL values outside ``values``, with their counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
            .groupBy(col).count())


def check_accepted_range(df: DataFrame, col: str, lo=None, hi=None,
                         inclusive: bool = True) -> DataFrame:
    """Rows whose non-NULL value lies outside the bounds."""
    return df.where(_out_of_range(F.col(col), lo, hi, inclusive))


def _out_of_range(c: Column, lo, hi, inclusive: bool) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | ((c < lo) if inclusive else (c <= lo))
    if hi is not None:
        cond = cond | ((c > hi) if inclusive else (c >= hi))
    return F.coalesce(cond, F.lit(False))


# Checks that count rows per key; all others look at single rows.
KEY_KINDS = ("unique", "unique_combination", "accepted_values")


@dataclass(frozen=True)
class Check:
    """One declared data check on a model."""

    model: str
    kind: str  # not_null, unique, unique_combination, accepted_values, accepted_range
    columns: tuple[str, ...]
    values: tuple = field(default=())
    lo: object = None
    hi: object = None

    @property
    def columns_text(self) -> str:
        return ",".join(self.columns)


def _model_failures(df: DataFrame, checks: Sequence[tuple[int, Check]]) -> DataFrame:
    """``_order, failures`` of all checks of one model, from a single pass over it.

    Every set of key columns is a grouping set, and the empty set carries the
    row-level checks, so each task reduces its rows to one count per key.
    """
    columns = sorted({c for _, chk in checks if chk.kind in KEY_KINDS for c in chk.columns})
    sets = sorted({tuple(sorted(chk.columns)) if chk.kind in KEY_KINDS else () for _, chk in checks})

    def level(of: Sequence[str]) -> int:  # as grouping_id numbers it: a bit per column left out
        return sum(1 << i for i, c in enumerate(reversed(columns)) if c not in of)

    row_checks = [(i, chk) for i, chk in checks if chk.kind not in KEY_KINDS]
    bad_rows = [F.count_if(F.col(chk.columns[0]).isNull() if chk.kind == "not_null"
                           else _out_of_range(F.col(chk.columns[0]), chk.lo, chk.hi, True)).alias(f"_bad{i}")
                for i, chk in row_checks]
    counted = [F.count(F.lit(1)).alias("_n"), *bad_rows]
    groups = df.groupingSets(sets, *columns).agg(F.grouping_id().alias("_level"), *counted) \
        if columns else df.agg(F.lit(0).alias("_level"), *counted)
    failures = []
    for i, chk in checks:
        if chk.kind not in KEY_KINDS:
            failed = F.sum(F.when(F.col("_level") == level(()), F.col(f"_bad{i}")))
        else:
            value = F.col(chk.columns[0])
            bad = {"unique": value.isNotNull() & (F.col("_n") > 1), "unique_combination": F.col("_n") > 1,
                   "accepted_values": value.isNotNull() & ~value.isin(*chk.values)}[chk.kind]
            failed = F.count_if((F.col("_level") == level(chk.columns)) & bad)
        failures.append(F.struct(F.lit(i).alias("_order"), F.coalesce(failed, F.lit(0)).alias("failures")))
    return groups.agg(F.array(*failures).alias("_all")).select(F.inline("_all"))


def evaluate_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check and report (model, check, columns, failures, passed).

    failures: not_null and accepted_range count rows; unique counts distinct
    non-NULL values occurring twice or more; unique_combination counts such
    combinations (NULL equal to NULL); accepted_values counts distinct
    non-NULL values outside the list.
    """
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for i, chk in enumerate(checks):
        by_model.setdefault(chk.model, []).append((i, chk))
    failures = reduce(DataFrame.unionByName, (_model_failures(tables[m], own) for m, own in by_model.items()))
    declared = F.array(*(F.struct(F.lit(c.model).alias("model"), F.lit(c.kind).alias("check"),
                                  F.lit(c.columns_text).alias("columns")) for c in checks))
    return (failures.withColumn("_check", F.get(declared, F.col("_order"))).orderBy("_order")
            .select("_check.*", "failures", (F.col("failures") == 0).alias("passed")))
