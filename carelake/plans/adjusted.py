"""Readmission measures refined the way full measure specifications do: planned
readmissions removed, rates by health plan, and outcomes against expected ones.

A stay's risk comes from its diagnoses. Codes map to condition categories, which
form families of related conditions; of each family only the category of the
greatest weight counts. A stay's chance of a readmission is logistic in the sum
of these weights plus a baseline, which is set so that all chances together add
up to the readmissions that were seen.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import completed_years, count_when, normalize_code, safe_rate, safe_ratio
from carelake.operators.relational import filter_eligible
from carelake.plans.enrollment import plan_history, with_plan
from carelake.plans.marts import admissions, member_dimension, readmissions
from carelake.plans.readmission_views import age_band, fully_enrolled
from carelake.plans.staging import stage_beneficiaries, stage_inpatient_claims
from carelake.session import cut_lineage
from carelake.sources.raw import read_table

STAY = ["beneficiary_id", "claim_id"]
#: Risk scores keep four decimals, so their distinct values stay few at any number of stays.
SCORE = "decimal(10,4)"


def _stay_codes(segments: DataFrame, columns: list[str]) -> DataFrame:
    """``beneficiary_id, claim_id, code`` of dated segments, each code once per stay."""
    return (segments.where(F.col("admission_date").isNotNull())
            .select(*STAY, F.explode(F.array_distinct(F.array(*map(normalize_code, columns)))).alias("code"))
            .where(F.col("code").isNotNull()).distinct())


def planned_claims(segments: DataFrame, lists: DataFrame) -> DataFrame:
    """``beneficiary_id, claim_id`` of the planned stays.

    A stay is planned if a procedure or the principal diagnosis of any segment is
    on a list of always-planned codes, or if a procedure is possibly planned and
    no principal diagnosis is acute.
    """
    codes = lists.select(normalize_code("CODE").alias("code"), F.col("CODE_LIST").alias("on_list")).distinct()
    procedures = _stay_codes(segments, [f"proc_{k}" for k in range(1, 7)]).withColumn("of", F.lit("procedure"))
    principal = _stay_codes(segments, ["dx_1"]).withColumn("of", F.lit("diagnosis"))
    # A list name ends in the kind of codes that it holds.
    found = (procedures.unionByName(principal).join(codes, "code")
             .where(F.col("on_list").endswith(F.col("of"))).groupBy(*STAY).agg(*(
                 F.bool_or(F.col("on_list") == name).alias(name) for name in
                 ("planned_procedure", "planned_diagnosis", "possible_procedure", "acute_diagnosis"))))
    return found.where("planned_procedure OR planned_diagnosis OR possible_procedure AND NOT acute_diagnosis"
                       ).select(*STAY)


def with_planned_flag(readm: DataFrame, planned: DataFrame) -> DataFrame:
    """``readm`` with ``is_planned``: the stay is followed by a planned readmission."""
    following = planned.select("beneficiary_id", F.col("claim_id").alias("readmit_claim_id"),
                               F.lit(True).alias("_planned"))
    return readm.join(following, ["beneficiary_id", "readmit_claim_id"], "left").select(
        *readm.columns, (F.col("is_30d_readmit") & F.col("_planned").isNotNull()).alias("is_planned"))


def planned_exclusion(readm: DataFrame, planned: DataFrame) -> DataFrame:
    """Headline rate with planned readmissions removed from the numerator."""
    readmit = F.col("is_30d_readmit")
    return with_planned_flag(filter_eligible(readm), planned).agg(
        F.count(F.lit(1)).cast("bigint").alias("eligible"),
        F.count_if(readmit).alias("readmissions"),
        F.count_if("is_planned").alias("planned_readmissions"),
        F.count_if(readmit & ~F.col("is_planned")).alias("unplanned_readmissions"),
    ).select("*", safe_rate("unplanned_readmissions", "eligible").alias("rate"),
             safe_rate("readmissions", "eligible").alias("rate_all"))


def planned_readmission_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = stage_inpatient_claims(spark, data_dir)
    return planned_exclusion(readmissions(admissions(segments)),
                             planned_claims(segments, read_table(spark, data_dir, "planned_stay_codes")))


def rates_by_plan(readm: DataFrame, history: DataFrame) -> DataFrame:
    """Eligible stays, readmissions and rate per plan of the member on the day of
    admission; stays of members without a plan that day have a NULL ``plan_id``."""
    return (with_plan(filter_eligible(readm), history, "index_admission_date").groupBy("plan_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("eligible"),
                 count_when(F.col("is_30d_readmit")).cast("bigint").alias("readmissions"))
            .select("*", safe_rate("readmissions", "eligible").alias("rate")))


def readmission_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = stage_inpatient_claims(spark, data_dir)
    return rates_by_plan(readmissions(admissions(segments)),
                         plan_history(read_table(spark, data_dir, "plan_enrollment")))


def stay_risks(segments: DataFrame, categories: DataFrame) -> DataFrame:
    """``beneficiary_id, claim_id, risk`` of the stays with a code of any category."""
    weights = categories.select(normalize_code("DGNS_CD").alias("code"), "FAMILY_CD",
                                F.col("RISK_WEIGHT").cast(SCORE).alias("weight")).distinct()
    families = (_stay_codes(segments, [f"dx_{k}" for k in range(1, 11)]).join(weights, "code")
                .groupBy(*STAY, "FAMILY_CD").agg(F.max("weight").alias("weight")))
    return families.groupBy(*STAY).agg(F.sum("weight").cast(SCORE).alias("risk"))


def baseline(scores: np.ndarray, stays: np.ndarray, observed: int) -> float:
    """The constant that makes the chances of all ``stays`` add up to ``observed``."""
    if observed <= 0 or observed >= stays.sum():
        return math.copysign(math.inf, observed - 0.5)
    low, high = -60.0 - scores.max(), 60.0 - scores.min()
    for _ in range(200):
        middle = (low + high) / 2
        expected = (stays / (1 + np.exp(-(middle + scores)))).sum()
        low, high = (middle, high) if expected < observed else (low, middle)
    return (low + high) / 2


def with_chances(stays: DataFrame, risks: DataFrame, outcome: Column) -> DataFrame:
    """``stays`` with ``outcome`` as 0 or 1 and its ``chance``; both have the same sum.

    The baseline is found from the number of stays per distinct risk score, a
    table whose size depends on the weights' decimals, not on the stays.
    """
    scored = cut_lineage(stays.join(
        risks.withColumnRenamed("claim_id", "index_claim_id"), ["beneficiary_id", "index_claim_id"], "left").select(
        *stays.columns, outcome.cast("int").alias("outcome"),
        F.coalesce(F.col("risk"), F.lit(0)).cast("double").alias("risk")))
    summary = scored.groupBy("risk").agg(F.count(F.lit(1)).alias("stays"), F.sum("outcome").alias("seen")).toPandas()
    constant = baseline(summary.risk.to_numpy(), summary.stays.to_numpy(), int(summary.seen.sum())) \
        if len(summary) else 0.0
    return scored.withColumn("chance", 1 / (1 + F.exp(-(F.col("risk") + F.lit(constant))))).drop("risk")


def risk_adjusted(readm: DataFrame, risks: DataFrame) -> DataFrame:
    """Risk-standardized readmission rate per hospital: observed over expected
    readmissions, times the overall rate. ``readm`` keeps ``provider_id``."""
    scored = with_chances(filter_eligible(readm), risks, F.col("is_30d_readmit"))
    overall = F.broadcast(scored.agg(F.avg("outcome").alias("overall_rate")))  # one row
    per = scored.groupBy("provider_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("eligible"), F.sum("outcome").cast("bigint").alias("observed"),
        F.sum("chance").alias("expected"))
    ratio = safe_ratio("observed", "expected")
    return per.crossJoin(overall).select(
        "provider_id", "eligible", "observed", "expected", ratio.alias("oe_ratio"),
        (ratio * F.col("overall_rate") * 100.0).alias("risk_standardized_rate_pct"))


def risk_adjusted_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = stage_inpatient_claims(spark, data_dir)
    return risk_adjusted(readmissions(admissions(segments), keep=("provider_id",)),
                         stay_risks(segments, read_table(spark, data_dir, "risk_categories")))


def full_measure(readm: DataFrame, member_years: DataFrame, members: DataFrame, history: DataFrame,
                 planned: DataFrame, risks: DataFrame) -> DataFrame:
    """Observed and expected unplanned readmissions per plan and age band.

    Index stays are eligible stays of adults of known age who were fully
    enrolled in the year of admission.
    """
    age = completed_years("birth_date", "index_admission_date")
    stays = (filter_eligible(readm).withColumn("year", F.year("index_admission_date"))
             .join(fully_enrolled(member_years), ["beneficiary_id", "year"])
             .join(members.select("beneficiary_id", "birth_date"), "beneficiary_id")
             .where(age >= 18).withColumn("age_band", age_band(age)))
    flagged = with_planned_flag(with_plan(stays, history, "index_admission_date"), planned).select(
        "beneficiary_id", "index_claim_id", "plan_id", "age_band",
        (F.col("is_30d_readmit") & ~F.col("is_planned")).alias("unplanned"))
    return (with_chances(flagged, risks, F.col("unplanned")).groupBy("plan_id", "age_band")
            .agg(F.count(F.lit(1)).cast("bigint").alias("index_stays"), F.sum("outcome").cast("bigint").alias("observed"),
                 F.sum("chance").alias("expected"))
            .select("*", safe_rate("observed", "index_stays").alias("observed_rate"),
                    safe_ratio("observed", "expected").alias("oe_ratio")))


def full_readmission_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = stage_inpatient_claims(spark, data_dir)
    return full_measure(
        readmissions(admissions(segments)), stage_beneficiaries(spark, data_dir), member_dimension(spark, data_dir),
        plan_history(read_table(spark, data_dir, "plan_enrollment")),
        planned_claims(segments, read_table(spark, data_dir, "planned_stay_codes")),
        stay_risks(segments, read_table(spark, data_dir, "risk_categories")))
