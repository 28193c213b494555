"""Access to the raw layer: one Parquet table per extract in a data folder."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import MEMBER_YEARS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def data_key(data_dir: str) -> str:
    """Short stable name of a data folder, so reruns over it reuse one output."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def member_years(spark: SparkSession, data_dir: str,
                 years: tuple[int, ...] = MEMBER_YEARS) -> dict[int, DataFrame]:
    """The yearly member summaries, keyed by calendar year."""
    return {y: read_table(spark, data_dir, f"beneficiary_{y}") for y in years}


# Columns whose equality makes two rows of a raw table copies of each other.
COPY_KEYS = {
    "beneficiary_2008": ("DESYNPUF_ID",),
    "beneficiary_2009": ("DESYNPUF_ID",),
    "beneficiary_2010": ("DESYNPUF_ID",),
    "inpatient_claims": ("CLM_ID", "RECEIVED_TS", "SEGMENT"),
    "outpatient_claims": ("CLM_ID", "SEGMENT"),
    "carrier_claims": ("CLM_ID",),
    "drug_events": ("PDE_ID",),
}


def unique_rows(spark: SparkSession, data_dir: str, name: str,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Raw table ``name`` with exact repeats counted once.

    Rows that agree on the table's copy key are copies, so deduplicating on
    the key gives the same rows as a full-row ``distinct`` while letting
    Catalyst read only the columns the job uses. When the job names its
    ``columns``, a hash ``distinct`` over those columns plus the key does the
    same work without the sort that key-only deduplication needs.
    """
    df = read_table(spark, data_dir, name)
    key = list(COPY_KEYS[name])
    keyed = reduce(Column.__and__, (F.col(c).isNotNull() for c in key))
    # Rows without a full key are copies only if they agree in every column.
    unkeyed = df.where(~keyed).distinct()
    if columns is not None:
        wanted = [*key, *[c for c in columns if c not in key]]
        return df.where(keyed).select(*wanted).distinct().unionByName(unkeyed.select(*wanted))
    return df.where(keyed).dropDuplicates(key).unionByName(unkeyed)
