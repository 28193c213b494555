"""CSV extracts whose column names and types come from the files themselves.

Each folder holds the files of one delivery, which share a header. Folders of
one table are appended by column name, ignoring case; a column that a delivery
lacks is NULL in its rows. Fields lose surrounding spaces, then empty fields and
the null tokens mean NULL, quoted or not. Quoted fields may hold commas, doubled
quotes and line breaks.

A value's kind is a number that grows with what is needed to hold it, so a
column's type is the greatest kind of its values: one partial aggregate over all
files, without joining records to anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import NULL_TOKENS

#: Types from narrow to wide; a value that fits one fits all later ones.
KINDS = ("int", "bigint", "double", "string")


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """All fields of the files below ``path`` as text, under upper-case header names.

    A file whose header differs from the others' raises an error, as its fields
    would bind to the wrong columns.
    """
    fields = spark.read.csv(path, header=True, enforceSchema=False, multiLine=True, lineSep="\n", escape='"',
                            ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True, mode="FAILFAST")

    def value(name: str) -> Column:
        text = F.trim(F.col(f"`{name.replace('`', '``')}`"))
        return F.when(~text.isin("", *NULL_TOKENS), text).alias(name.strip().upper())

    return fields.select(*map(value, fields.columns))


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """The deliveries of one table in a row, bound by name; repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                  (read_delivery(spark, path) for path in paths))


def _kind(value: Column) -> Column:
    # A cast that fails is slow, so ten-digit identifiers are not tried as int.
    whole = value.try_cast("bigint")
    integer = (F.when((F.length(value) < 10) | whole.between(-2**31, 2**31 - 1), 0)
               .when(whole.isNotNull(), 1).otherwise(2))
    return (F.when(value.rlike(r"^[+-]?[0-9]+$"), integer)
            .when(value.rlike(r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)$"), 2)
            .when(value.isNotNull(), 3))


def infer_column_types(texts: DataFrame) -> dict[str, str]:
    """The narrowest type that fits all values of each column; ``string`` without values."""
    kinds = texts.agg(*(F.max(_kind(F.col(c))).alias(c) for c in texts.columns)).first()
    return {c: "string" if kinds[c] is None else KINDS[kinds[c]] for c in texts.columns}


def cast_columns(texts: DataFrame, types: dict[str, str]) -> DataFrame:
    return texts.select(*(F.col(c).cast(t).alias(c) for c, t in types.items()))
