"""Generic relational operators over DataFrames.

They take column names as parameters and express their work with the
DataFrame API, so Catalyst plans partial aggregation, window placement and
join strategy.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Select raw columns under business names, in the order given."""
    return df.select(*[F.col(a).alias(b) for a, b in mapping])


def filter_required(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.dropna(subset=list(cols))


def filter_eligible(readmissions: DataFrame) -> DataFrame:
    """Index stays that are not a transfer or overlap."""
    return readmissions.where(~F.col("is_transfer_or_overlap"))


def union_periods(tables: Mapping[int, DataFrame], tag: str = "calendar_year",
                  position: int = 1) -> DataFrame:
    """Stack per-period tables, tagging each row with its period; repeats kept."""
    out = None
    for period, df in tables.items():
        cols = df.columns
        tagged = df.select(*cols[:position], F.lit(period).cast("int").alias(tag), *cols[position:])
        out = tagged if out is None else out.unionByName(tagged)
    return out


_AGGS = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}


def group_collapse(df: DataFrame, keys: Sequence[str],
                   spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """One row per key; each output column collapses one input column on its own.

    ``spec`` holds ``(output, aggregate, input)`` with aggregate one of
    min, max, sum and count (``count`` of ``*`` counts rows).
    """
    aggs = []
    for out, agg, src in spec:
        if agg == "count" and src == "*":
            aggs.append(F.count(F.lit(1)).alias(out))
        else:
            aggs.append(_AGGS[agg](F.col(src)).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep each key's first row by ``order`` (newest first when order is descending).

    Catalyst turns rank-then-filter into a ``WindowGroupLimit`` on both sides
    of the shuffle, so only one row per key and partition crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def next_event(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
               cols: Mapping[str, str]) -> DataFrame:
    """Attach the next row's values within a key; NULL on the key's last row."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.select("*", *[F.lead(src).over(w).alias(out) for out, src in cols.items()])


def next_event_by_block(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                        cols: Mapping[str, str]) -> DataFrame:
    """``next_event`` that never puts a whole key into one task.

    ``order`` lists ascending sort columns as (name, nulls_last); its first
    column is the block (for instance the event date). The next row is looked
    up inside each (key, block) group; the last row of a group takes the first
    row of the key's next block. Only the first and last row of each block
    take part in the per-key step, so the work of one key is bounded by its
    number of distinct blocks (days of history), not by its number of rows,
    and a key holding a large share of all rows is spread over many tasks.
    Both branches read the same (key, block) exchange, which Spark reuses.
    """
    block = order[0][0]
    sort = [F.col(n).asc_nulls_last() if nl else F.col(n).asc_nulls_first() for n, nl in order[1:]]
    within = Window.partitionBy(*keys, block).orderBy(*(sort or [F.lit(0)]))
    x = df.select("*",
                  F.lag(F.lit(1)).over(within).isNull().alias("_first"),
                  F.lead(F.lit(1)).over(within).isNull().alias("_last"),
                  *[F.lead(src).over(within).alias(f"_next_{out}") for out, src in cols.items()])
    inner = x.where(~F.col("_last"))
    # Only the first and last row of each block go through the per-key step;
    # after a block's last row comes the next block's first row.
    across = Window.partitionBy(*keys).orderBy(block, F.col("_last").cast("int"))
    edges = x.where(F.col("_first") | F.col("_last")).select(
        *df.columns, "_last", *[F.lead(src).over(across).alias(f"_next_{out}") for out, src in cols.items()])
    last = edges.where(F.col("_last"))
    out_cols = [*df.columns, *[F.col(f"_next_{out}").alias(out) for out in cols]]
    return inner.select(*out_cols).unionByName(last.select(*out_cols))


def stack_aggregates(row: DataFrame, label_col: str,
                     items: Sequence[tuple[str, Sequence[str]]],
                     value_cols: Sequence[str]) -> DataFrame:
    """Turn one wide aggregate row into long form: one row per label.

    ``items`` pairs each label with the wide columns that hold its values,
    in the order of ``value_cols``.
    """
    structs = [
        F.struct(F.lit(label).alias(label_col),
                 *[F.col(src).alias(dst) for src, dst in zip(srcs, value_cols)])
        for label, srcs in items
    ]
    return row.select(F.inline(F.array(*structs)))
