"""Combinations of conditions that patients are readmitted with.

A set of conditions can only be frequent if every part of it is. So sets grow by
one condition at a time, and only stays that hold a frequent set take part in the
next step. Stays with the same conditions are counted once, with their number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import normalize_code, safe_rate, safe_ratio
from carelake.operators.relational import filter_eligible
from carelake.plans.marts import admissions, readmissions
from carelake.plans.staging import stage_inpatient_claims
from carelake.session import cut_lineage, release
from carelake.sources.raw import read_table

STAY = ["beneficiary_id", "claim_id"]


def stay_conditions(segments: DataFrame, categories: DataFrame) -> DataFrame:
    """``beneficiary_id, claim_id, conditions``: the sorted categories of all diagnoses of a stay."""
    names = categories.select(normalize_code("DGNS_CD").alias("code"), "CATEGORY_CD").distinct()
    codes = segments.select(*STAY, F.explode(F.array_distinct(F.array(
        *(normalize_code(f"dx_{k}") for k in range(1, 11))))).alias("code")).where("code IS NOT NULL")
    return codes.join(names, "code").groupBy(*STAY).agg(F.array_sort(F.collect_set("CATEGORY_CD")).alias("conditions"))


def frequent_sets(stays: DataFrame, least: int) -> DataFrame:
    """``members, stays, readmissions`` of every set of conditions that at least ``least`` stays hold.

    ``stays`` has sorted ``conditions`` and ``is_30d_readmit``.
    """
    counts = [F.sum(c).alias(c) for c in ("stays", "readmissions")]
    held = cut_lineage(
        stays.groupBy("conditions")
        .agg(F.count(F.lit(1)).alias("stays"), F.count_if("is_30d_readmit").alias("readmissions"))
        .select("*", F.explode(F.transform("conditions", lambda c: F.array(c))).alias("members")))
    found: list[DataFrame] = []
    while True:
        found.append(cut_lineage(held.groupBy("members").agg(*counts).where(F.col("stays") >= least)))
        if found[-1].isEmpty():
            release(held)
            return reduce(DataFrame.unionByName, found)
        later = F.filter("conditions", lambda c: c > F.element_at("members", -1))
        previous, held = held, cut_lineage(
            held.join(found[-1].select("members"), "members", "left_semi")
            .select("conditions", "stays", "readmissions", "members", F.explode(later).alias("next"))
            .select("conditions", "stays", "readmissions", F.concat("members", F.array("next")).alias("members")))
        release(previous)


def condition_set_rates(eligible: DataFrame, conditions: DataFrame, *, least: int = 5, percent: int = 1) -> DataFrame:
    """Readmission rate of every set of conditions found in at least ``least`` stays and ``percent`` of all."""
    stays = cut_lineage(eligible.select("beneficiary_id", F.col("index_claim_id").alias("claim_id"), "is_30d_readmit")
                        .join(conditions, STAY, "left"))
    total, seen = stays.agg(F.count(F.lit(1)), F.count_if("is_30d_readmit")).first()
    sets = frequent_sets(stays.where("conditions IS NOT NULL"), max(least, -(-total * percent // 100)))
    release(stays)
    rate = safe_rate("readmissions", "stays")
    overall = F.lit(100.0 * seen / total if total else None).cast("double")
    return sets.select(
        F.array_join("members", ",").alias("condition_set"), F.size("members").alias("set_size"), "stays",
        "readmissions", rate.alias("rate"), safe_ratio(rate, overall).alias("lift"))


def readmission_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent combination of condition categories with its readmission rate."""
    segments = stage_inpatient_claims(spark, data_dir)
    return condition_set_rates(filter_eligible(readmissions(admissions(segments))),
                               stay_conditions(segments, read_table(spark, data_dir, "risk_categories")))
