"""One ordered timeline of all claims and fills per member, and care sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import parse_packed_date
from carelake.operators.intervals import running_by_block
from carelake.plans.claims import CURRENT_SEGMENTS_SQL, inpatient_current
from carelake.plans.staging import packed_date_sql
from carelake.sources.raw import read_table

# Claim sources in timeline order for same-day rows.
SOURCES = ("inpatient", "outpatient", "carrier", "drug")


def timeline_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(beneficiary_id, source, claim_id, service_date) of every claim and fill."""
    ip = inpatient_current(spark, data_dir, ("DESYNPUF_ID", "CLM_FROM_DT")).where(F.col("SEGMENT") == 1).select(
        "DESYNPUF_ID", F.lit("inpatient").alias("source"), F.col("CLM_ID").alias("claim_id"), "CLM_FROM_DT")
    op = read_table(spark, data_dir, "outpatient_claims").where(F.col("SEGMENT") == 1).select(
        "DESYNPUF_ID", F.lit("outpatient").alias("source"), F.col("CLM_ID").alias("claim_id"), "CLM_FROM_DT")
    car = read_table(spark, data_dir, "carrier_claims").select(
        "DESYNPUF_ID", F.lit("carrier").alias("source"), F.col("CLM_ID").alias("claim_id"), "CLM_FROM_DT")
    rx = read_table(spark, data_dir, "drug_events").select(
        "DESYNPUF_ID", F.lit("drug").alias("source"), F.col("PDE_ID").alias("claim_id"),
        F.col("SRVC_DT").alias("CLM_FROM_DT"))
    rows = ip.unionByName(op).unionByName(car).unionByName(rx)
    return (rows.select(F.col("DESYNPUF_ID").alias("beneficiary_id"), "source", "claim_id",
                        parse_packed_date("CLM_FROM_DT").alias("service_date"))
            .where(F.col("beneficiary_id").isNotNull() & F.col("service_date").isNotNull())
            .distinct())


def source_rank():
    rank = F.lit(None)
    for i, s in enumerate(SOURCES):
        rank = F.when(F.col("source") == s, i) if i == 0 else rank.when(F.col("source") == s, i)
    return rank


def sequence(rows: DataFrame) -> DataFrame:
    """Number each member's rows from 1 by service date, source order, claim id.

    The number is a running count per service day plus the count of the
    member's rows on earlier days (``running_by_block``), so no task holds a
    member's whole history.
    """
    within = [source_rank(), F.col("claim_id")]
    return running_by_block(rows, ["beneficiary_id"], "service_date", within,
                            [("seq", "sum", F.lit(1), True)]).withColumn("seq", F.col("seq").cast("bigint"))


def member_claim_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence(timeline_rows(spark, data_dir))


def sessions(rows: DataFrame, gap_days: int = 3) -> DataFrame:
    """Care sessions: in timeline order a row opens a new session when it comes
    more than ``gap_days`` after the previous row of the member.

    Rows of one day always share a session, so sessions are built from one
    row per member and service day: the per-member step is bounded by the
    days of history, not by the number of claims.
    """
    days = rows.groupBy("beneficiary_id", "service_date").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("source").alias("srcs"))
    w = Window.partitionBy("beneficiary_id").orderBy("service_date")
    prev = F.lag("service_date").over(w)
    opens = F.when(prev.isNull() | (F.datediff("service_date", prev) > gap_days), 1).otherwise(0)
    numbered = days.withColumn("_opens", opens).withColumn(
        "session_no", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return (numbered.groupBy("beneficiary_id", "session_no")
            .agg(F.min("service_date").alias("start_date"), F.max("service_date").alias("end_date"),
                 F.sum("n").cast("bigint").alias("claims"),
                 F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("srcs")))), ",")
                 .alias("sources")))


def care_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(timeline_rows(spark, data_dir))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

TIMELINE_SQL = f"""
WITH r AS (
  SELECT DESYNPUF_ID, 'inpatient' AS source, 0 AS o, CLM_ID AS claim_id, CLM_FROM_DT AS d
    FROM ({CURRENT_SEGMENTS_SQL}) c WHERE SEGMENT = 1
  UNION ALL SELECT DESYNPUF_ID, 'outpatient', 1, CLM_ID, CLM_FROM_DT FROM outpatient_claims WHERE SEGMENT = 1
  UNION ALL SELECT DESYNPUF_ID, 'carrier', 2, CLM_ID, CLM_FROM_DT FROM carrier_claims
  UNION ALL SELECT DESYNPUF_ID, 'drug', 3, PDE_ID, SRVC_DT FROM drug_events),
t AS (SELECT DISTINCT DESYNPUF_ID AS beneficiary_id, source, o, claim_id, {packed_date_sql('d')} AS service_date
      FROM r WHERE DESYNPUF_ID IS NOT NULL AND {packed_date_sql('d')} IS NOT NULL)
SELECT beneficiary_id, source, claim_id, service_date,
       row_number() OVER (PARTITION BY beneficiary_id ORDER BY service_date, o, claim_id) AS seq
FROM t
"""

CARE_SESSIONS_SQL = f"""
WITH t AS (SELECT *, lag(service_date) OVER (PARTITION BY beneficiary_id ORDER BY seq) AS prev
           FROM ({TIMELINE_SQL}) x),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('day', prev, service_date) > 3 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY beneficiary_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS session_no
      FROM t)
SELECT beneficiary_id, CAST(session_no AS INTEGER) AS session_no, min(service_date) AS start_date,
       max(service_date) AS end_date, count(*) AS claims,
       array_to_string(list_sort(list_distinct(list(source))), ',') AS sources
FROM s GROUP BY 1, 2
"""
