"""Shared views of the four claim tables.

- current inpatient rows: one row per (claim, segment), the newest receipt;
- each table with its valid service date and paid amount, for cross-table
  cost and utilization work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import parse_packed_date
from carelake.sources.raw import read_table, unique_rows

CLAIM_TABLES = ("inpatient_claims", "outpatient_claims", "carrier_claims", "drug_events")


def current_segments(raw_inpatient: DataFrame) -> DataFrame:
    """Newest receipt per (CLM_ID, SEGMENT), whatever its member id.

    ``max_by`` is a regular aggregate, so each task first keeps only its own
    newest version per key (map-side partial aggregation) and a claim with many
    copies cannot overload the reducer that owns it. Rows with a NULL claim id
    are not merged; a row without a receipt time is older than any other.
    """
    cols = raw_inpatient.columns
    payload = [c for c in cols if c not in ("CLM_ID", "SEGMENT")]
    newest = (raw_inpatient.where(F.col("CLM_ID").isNotNull())
              .groupBy("CLM_ID", "SEGMENT")
              .agg(F.max_by(F.struct(*payload), F.struct(F.col("RECEIVED_TS").isNotNull(), "RECEIVED_TS")).alias("_row")))
    return newest.select(*[F.col(c) if c in ("CLM_ID", "SEGMENT") else F.col(f"_row.{c}").alias(c)
                           for c in cols])


def inpatient_current(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Current inpatient rows. Naming the ``columns`` a job uses keeps the others out of
    the scan and the shuffle, as Catalyst can't prune the versions' fields."""
    if columns != ("*",):
        columns = ("CLM_ID", "SEGMENT", "RECEIVED_TS", *columns)
    return current_segments(read_table(spark, data_dir, "inpatient_claims").select(*columns))


def carrier_paid(df: DataFrame):
    """Sum of the three line payments of a carrier claim; NULL lines add nothing."""
    return (F.coalesce(F.col("LINE_NCH_PMT_AMT_1"), F.lit(0))
            + F.coalesce(F.col("LINE_NCH_PMT_AMT_2"), F.lit(0))
            + F.coalesce(F.col("LINE_NCH_PMT_AMT_3"), F.lit(0))).cast("decimal(14,2)")


def service_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Per claim table: (beneficiary_id, claim_id, service_date, paid), with
    inpatient reduced to current rows and exact repeats of the others once.
    Rows with an invalid or NULL service date or member id are left out."""
    ip = inpatient_current(spark, data_dir, ("DESYNPUF_ID", "CLM_FROM_DT", "CLM_PMT_AMT")).select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), F.col("CLM_ID").alias("claim_id"),
        parse_packed_date("CLM_FROM_DT").alias("service_date"),
        F.col("CLM_PMT_AMT").alias("paid"), F.col("SEGMENT").alias("segment"))
    op = unique_rows(spark, data_dir, "outpatient_claims", ("DESYNPUF_ID", "CLM_FROM_DT", "CLM_PMT_AMT")).select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), F.col("CLM_ID").alias("claim_id"),
        parse_packed_date("CLM_FROM_DT").alias("service_date"),
        F.col("CLM_PMT_AMT").alias("paid"), F.col("SEGMENT").alias("segment"))
    car_raw = unique_rows(spark, data_dir, "carrier_claims",
                          ("DESYNPUF_ID", "CLM_FROM_DT", *[f"LINE_NCH_PMT_AMT_{k}" for k in (1, 2, 3)]))
    car = car_raw.select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), F.col("CLM_ID").alias("claim_id"),
        parse_packed_date("CLM_FROM_DT").alias("service_date"),
        carrier_paid(car_raw).alias("paid"), F.lit(None).cast("int").alias("segment"))
    rx = unique_rows(spark, data_dir, "drug_events", ("DESYNPUF_ID", "SRVC_DT", "TOT_RX_CST_AMT")).select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), F.col("PDE_ID").alias("claim_id"),
        parse_packed_date("SRVC_DT").alias("service_date"),
        F.col("TOT_RX_CST_AMT").alias("paid"), F.lit(None).cast("int").alias("segment"))
    out = {}
    for name, df in (("inpatient", ip), ("outpatient", op), ("carrier", car), ("drug", rx)):
        out[name] = df.where(F.col("beneficiary_id").isNotNull() & F.col("service_date").isNotNull())
    return out


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

CURRENT_SEGMENTS_SQL = """
SELECT * FROM inpatient_claims WHERE CLM_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CLM_ID, SEGMENT ORDER BY RECEIVED_TS DESC) = 1
"""
