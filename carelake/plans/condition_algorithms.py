"""Chronic-condition indicators re-derived from claims with look-back rules.

For every member-year of the summaries and each of the eleven conditions, the
indicator is true when, within the condition's reference period ending with
that year, the member has at least one inpatient claim, or at least two other
claims or prescription fills, with a code that shows the condition. Codes,
conditions and reference periods come from a table; diagnosis codes match
without regard to case, spaces and dots.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import normalize_code, parse_packed_date
from carelake.plans.staging import stage_beneficiaries
from carelake.schemas import CONDITION_FLAGS, MEMBER_YEAR_KEY
from carelake.sources.raw import read_table, unique_rows

# Per table: service date, claim id, kind of its codes, code columns.
CLAIM_SOURCES = {
    "inpatient_claims": ("CLM_FROM_DT", "CLM_ID", "DX", [f"ICD9_DGNS_CD_{k}" for k in range(1, 11)]),
    "outpatient_claims": ("CLM_FROM_DT", "CLM_ID", "DX", [f"ICD9_DGNS_CD_{k}" for k in range(1, 7)]),
    "carrier_claims": ("CLM_FROM_DT", "CLM_ID", "DX", [f"ICD9_DGNS_CD_{k}" for k in range(1, 5)]),
    "drug_events": ("SRVC_DT", "PDE_ID", "NDC", ["PROD_SRVC_ID"]),
}


def coded_claims(table: str, claims: DataFrame) -> DataFrame:
    """``beneficiary_id, year, source, claim_id, kind, code`` of every code on the claims of ``table``."""
    date, claim_id, kind, columns = CLAIM_SOURCES[table]
    return claims.select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), F.year(parse_packed_date(date)).alias("year"),
        F.lit(table).alias("source"), F.col(claim_id).alias("claim_id"), F.lit(kind).alias("kind"),
        F.explode(F.array_distinct(F.array(*map(normalize_code, columns)))).alias("code")).where(
        F.col("beneficiary_id").isNotNull() & F.col("year").isNotNull() & F.col("code").isNotNull())


def qualifying_claims(coded: DataFrame, codes: DataFrame) -> DataFrame:
    """``beneficiary_id, condition, lookback, year`` with the numbers of inpatient claims (``ip``)
    and of other claims and fills (``other``) that show the condition."""
    shows = codes.select(F.col("CODE_KIND").alias("kind"), normalize_code("CODE").alias("code"),
                         F.col("CONDITION").alias("condition"), F.col("LOOKBACK_YEARS").alias("lookback")).distinct()
    hits = coded.join(shows, ["kind", "code"]).select(
        "beneficiary_id", "condition", "lookback", "year", "source", "claim_id").distinct()
    inpatient = F.col("source") == "inpatient_claims"
    return hits.groupBy("beneficiary_id", "condition", "lookback", "year").agg(
        F.count_if(inpatient).alias("ip"), F.count_if(~inpatient).alias("other"))


def derive_indicators(members: DataFrame, claim_counts: DataFrame) -> DataFrame:
    """Indicators per member-year from claim counts spread over each condition's reference period."""
    spread = claim_counts.select(
        "beneficiary_id", "condition", "ip", "other",
        F.explode(F.sequence(F.col("year"), F.col("year") + F.col("lookback") - 1)).alias("calendar_year"))
    met = (spread.groupBy("beneficiary_id", "condition", "calendar_year")
           .agg(F.sum("ip").alias("ip"), F.sum("other").alias("other"))
           .where((F.col("ip") >= 1) | (F.col("other") >= 2))
           .groupBy(*MEMBER_YEAR_KEY).agg(F.collect_set("condition").alias("met")))
    base = members.select(*MEMBER_YEAR_KEY).distinct()
    return base.join(met, MEMBER_YEAR_KEY, "left").select(*MEMBER_YEAR_KEY, *(
        F.coalesce(F.array_contains("met", raw), F.lit(False)).alias(flag) for raw, flag in CONDITION_FLAGS))


def claims_chronic_condition_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    coded = reduce(DataFrame.unionByName, (
        coded_claims(table, unique_rows(spark, data_dir, table, ("DESYNPUF_ID", date, claim_id, *columns)))
        for table, (date, claim_id, _, columns) in CLAIM_SOURCES.items()))
    counts = qualifying_claims(coded, read_table(spark, data_dir, "condition_codes"))
    return derive_indicators(stage_beneficiaries(spark, data_dir), counts)
