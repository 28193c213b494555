"""Readmission reports: headline, chronic-condition cohorts, monthly series.

Each report is one aggregation over the readmission fact. The cohort report
pre-aggregates eligible stays per member before joining the member
dimension, so the join moves one row per member instead of one per stay and
a member with a huge number of stays cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import count_when, month_bucket, safe_rate
from carelake.operators.relational import filter_eligible, stack_aggregates
from carelake.plans.marts import member_dimension, readmission_fact

# Chronic-condition cohorts of the report: label and member-dimension flag.
COHORTS = (
    ("CHF", "has_chf"),
    ("COPD", "has_copd"),
    ("Diabetes", "has_diabetes"),
    ("CKD", "has_ckd"),
    ("Ischemic Heart", "has_ischemic_heart"),
    ("Stroke/TIA", "has_stroke_tia"),
)


def headline(readm: DataFrame) -> DataFrame:
    """One row: total stays, transfers, eligible stays, readmissions, rate over
    eligible stays and mean days to readmission over readmissions only."""
    transfer = F.col("is_transfer_or_overlap")
    readmit = F.col("is_30d_readmit")
    row = readm.agg(
        F.count(F.lit(1)).alias("total_admissions"),
        count_when(transfer).alias("transfers"),
        count_when(~transfer).alias("eligible"),
        count_when(readmit).alias("readmissions"),
        F.avg(F.when(readmit, F.col("days_to_readmit"))).alias("avg_days_readmit"),
    )
    return row.select(
        *[F.col(c).cast("double").alias(c)
          for c in ("total_admissions", "transfers", "eligible", "readmissions")],
        safe_rate("readmissions", "eligible").alias("readmit_rate_pct"),
        F.col("avg_days_readmit").cast("double"),
    )


def cohorts(readm: DataFrame, members: DataFrame,
            cohort_flags: tuple[tuple[str, str], ...] = COHORTS) -> DataFrame:
    """Eligible stays and readmission rate per overlapping chronic-condition cohort.

    Stays without a member row are dropped. An empty cohort keeps its row with
    a NULL rate; when no stay joins at all, both values are NULL.
    """
    per_member = (
        filter_eligible(readm)
        .groupBy("beneficiary_id")
        .agg(F.count(F.lit(1)).alias("stays"),
             count_when(F.col("is_30d_readmit")).alias("readmits"))
    )
    flags = [flag for _, flag in cohort_flags]
    joined = per_member.join(members.select("beneficiary_id", *flags), "beneficiary_id", "inner")
    aggs = []
    for i, (_, flag) in enumerate(cohort_flags):
        aggs.append(F.sum(F.when(F.col(flag), F.col("stays")).otherwise(0)).alias(f"a{i}"))
        aggs.append(F.sum(F.when(F.col(flag), F.col("readmits")).otherwise(0)).alias(f"r{i}"))
    wide = joined.agg(*aggs)
    long = stack_aggregates(wide, "cohort",
                            [(label, (f"a{i}", f"r{i}")) for i, (label, _) in enumerate(cohort_flags)],
                            ("admissions", "readmits"))
    return (long.select("cohort",
                        F.col("admissions").cast("double").alias("admissions"),
                        safe_rate("readmits", "admissions").alias("rate"))
            .orderBy(F.col("rate").desc_nulls_first(), F.col("cohort").asc()))


def monthly(readm: DataFrame) -> DataFrame:
    """Eligible stays, readmissions and rate per month of index admission."""
    eligible = filter_eligible(readm).where(F.col("index_admission_date").isNotNull())
    return (eligible.groupBy(month_bucket("index_admission_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("admissions"),
                 count_when(F.col("is_30d_readmit")).alias("readmissions"))
            .select("month",
                    F.col("admissions").cast("double"),
                    F.col("readmissions").cast("double"),
                    safe_rate("readmissions", "admissions").alias("readmit_rate_pct"))
            .orderBy("month"))


def monthly_vs_overall(monthly_df: DataFrame, headline_df: DataFrame) -> DataFrame:
    """Each month's rate beside the overall rate and their difference.

    The headline is a global aggregate, exactly one row, so broadcasting it is
    bounded whatever the data size.
    """
    overall = F.broadcast(headline_df.select(F.col("readmit_rate_pct").alias("overall_rate_pct")))
    return (monthly_df.select("month", "readmit_rate_pct").crossJoin(overall)
            .select("month", "readmit_rate_pct", "overall_rate_pct",
                    (F.col("readmit_rate_pct") - F.col("overall_rate_pct")).alias("difference_pct"))
            .orderBy("month"))


# --- jobs over a data folder -------------------------------------------------


def report_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    return headline(readmission_fact(spark, data_dir))


def report_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts(readmission_fact(spark, data_dir), member_dimension(spark, data_dir))


def report_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly(readmission_fact(spark, data_dir))


def report_monthly_vs_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    readm = readmission_fact(spark, data_dir)
    return monthly_vs_overall(monthly(readm), headline(readm))
