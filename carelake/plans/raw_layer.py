"""Whole raw load: create and fill every raw table from its CSV extracts alone.

Names and types come from the extracts, so a new column or table needs no
schema in the code. Each table is read twice, once to find its types and once
to load it, and replaces the table of an earlier load. The report is computed
from the stored tables, so it shows what later jobs will read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import write_table
from carelake.sources.inferred import cast_columns, infer_column_types, read_deliveries


def _total(column: str, kind: str) -> Column:
    # Whole numbers are summed exactly; a sum of long ids passes 64 bits.
    values = {"int": F.col(column).cast("decimal(20,0)"), "bigint": F.col(column).cast("decimal(20,0)"),
              "double": F.col(column)}
    return F.sum(values[kind]).cast("double") if kind in values else F.lit(None).cast("double")


def column_report(table: str, rows: DataFrame) -> DataFrame:
    """One row per column of a loaded table: type, rows, NULLs and the sum of its numbers."""
    types = dict(rows.dtypes)
    totals = rows.agg(F.count(F.lit(1)).alias("_rows"), *(
        F.struct(F.count(c).alias("n"), _total(c, types[c]).alias("total")).alias(c) for c in rows.columns))
    return totals.select(F.inline(F.array(*(F.struct(
        F.lit(table).alias("t"), F.lit(i).alias("position"), F.lit(c).alias("column_name"),
        F.lit(types[c]).alias("inferred_type"), F.col("_rows").alias("row_count"),
        (F.col("_rows") - F.col(c)["n"]).alias("null_count"), F.col(c)["total"].alias("control_total"))
        for i, c in enumerate(rows.columns, 1)))))


def load_raw_layer(spark: SparkSession, extracts: Mapping[str, Sequence[str]], out_dir: str) -> DataFrame:
    """Load each table of ``extracts`` (name to the folders of its deliveries) into
    ``<out_dir>/<name>`` and report its columns."""
    reports = []
    for table, paths in extracts.items():
        texts = read_deliveries(spark, paths)
        stored = write_table(cast_columns(texts, infer_column_types(texts)), f"{out_dir}/{table}")
        reports.append(column_report(table, stored))
    return reduce(DataFrame.unionByName, reports)
