"""Range joins and interval grouping within a key.

``window_join`` matches each left row to the right rows of the same key whose
date falls in a window [lo, hi] around it. A plain equi-join on the key with
the range as a filter would compare every pair of rows of a key; here the
time axis is cut into buckets as wide as the window, the left side is
replicated to the (at most two) buckets its window touches, and the join key
is (key, bucket). Comparisons are limited to rows that are close in time, so
a key with a long history does not cost quadratic work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(d: Column, width: int) -> Column:
    return F.floor(F.unix_date(d) / F.lit(width)).cast("bigint")


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_date: str,
                right_date: str, lo_days: int, hi_days: int) -> DataFrame:
    """Pairs (left row, right row) of equal ``keys`` with
    ``left_date + lo_days <= right_date <= left_date + hi_days``.

    Right columns other than the keys must not clash with left columns.
    """
    width = max(hi_days - lo_days + 1, 1)
    lo = F.date_add(F.col(left_date), lo_days)
    hi = F.date_add(F.col(left_date), hi_days)
    lb = left.where(F.col(left_date).isNotNull()).withColumn(
        "_lb", F.explode(F.sequence(_bucket(lo, width), _bucket(hi, width))))
    rb = right.where(F.col(right_date).isNotNull()).select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
        _bucket(F.col(right_date), width).alias("_rb"))
    cond = [F.col(k) == F.col(f"_rk_{k}") for k in keys] + [F.col("_lb") == F.col("_rb")]
    j = lb.join(rb, cond, "inner").where(
        (F.col(right_date) >= F.date_add(F.col(left_date), lo_days))
        & (F.col(right_date) <= F.date_add(F.col(left_date), hi_days)))
    return j.drop("_lb", "_rb", *[f"_rk_{k}" for k in keys])


def latest_value(points: DataFrame, changes: DataFrame, keys: Sequence[str], date: str, value: str) -> DataFrame:
    """``points`` with ``value`` as the key's latest row of ``changes`` on or before ``date`` has it.

    Both sides have the column ``date``; ``changes`` holds one row per key and day.
    Only distinct days are put in order, so one key's work is bounded by its days
    of history, and its points are spread over as many tasks. NULL without a match.
    """
    asked = points.where(F.col(date).isNotNull()).select(*keys, date).distinct()
    days = (asked.select("*", F.lit(True).alias("_asked"), F.lit(None).alias("_change"))
            .unionByName(changes.select(*keys, date, F.lit(None).alias("_asked"), F.struct(value).alias("_change")))
            .groupBy(*keys, date).agg(F.max("_asked").alias("_asked"), F.max("_change").alias("_change")))
    latest = F.last("_change", ignorenulls=True).over(Window.partitionBy(*keys).orderBy(date))
    found = days.select(*keys, date, "_asked", latest.alias("_latest")).where("_asked")
    return points.join(found.drop("_asked"), [*keys, date], "left").select(
        *points.columns, F.col(f"_latest.{value}").alias(value))


_COMBINE = {
    "sum": lambda prefix, inner: F.coalesce(prefix, F.lit(0)) + F.coalesce(inner, F.lit(0)),
    "max": lambda prefix, inner: F.greatest(prefix, inner),
}
_AGG = {"sum": F.sum, "max": F.max}


def running_by_block(df: DataFrame, keys: Sequence[str], block: str, within: Sequence[Column],
                     specs: Sequence[tuple[str, str, Column, bool]]) -> DataFrame:
    """Running aggregates per key over the order (block, *within), computed so
    that no task holds a whole key.

    ``specs`` holds (output, "sum" or "max", value, inclusive). Inside each
    (key, block) group a windowed running aggregate is taken; the totals of
    earlier blocks come from a per-key window over one row per block, whose
    size is bounded by the number of distinct blocks (for dates, the days of
    history), and are joined back on (key, block). ``inclusive`` says whether
    a row's own value counts. ``block`` must not be NULL.
    """
    names = [f"_v{i}" for i in range(len(specs))]
    base = df.select("*", *[value.alias(n) for n, (_, _, value, _) in zip(names, specs)])
    w = Window.partitionBy(*keys, block).orderBy(*within)
    inner = base.select("*", *[
        _AGG[agg](F.col(n)).over(w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1))
        .alias(f"_in{i}") for i, (n, (_, agg, _, inclusive)) in enumerate(zip(names, specs))])
    totals = base.groupBy(*keys, block).agg(
        *[_AGG[agg](F.col(n)).alias(f"_t{i}") for i, (n, (_, agg, _, _)) in enumerate(zip(names, specs))])
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(*keys, block, *[
        _AGG[agg](F.col(f"_t{i}")).over(earlier).alias(f"_p{i}") for i, (_, agg, _, _) in enumerate(specs)])
    j = inner.join(prefix, [*keys, block], "left")
    return j.select(*df.columns, *[
        _COMBINE[agg](F.col(f"_p{i}"), F.col(f"_in{i}")).alias(out) for i, (out, agg, _, _) in enumerate(specs)])
