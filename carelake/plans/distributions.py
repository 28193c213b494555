"""Approximate distribution summaries of members and payments.

Distinct members use HyperLogLog++ (``approx_count_distinct``) and payment
quantiles use Greenwald-Khanna sketches (``percentile_approx``). Both are
mergeable partial aggregates: each task builds a small sketch per group and
only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import month_bucket, parse_packed_date
from carelake.plans.carrier import line_long_form
from carelake.sources.raw import read_table

# Relative standard deviation of the distinct-count sketch (error well inside 2%).
DISTINCT_RSD = 0.004
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_members_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct members with any claim or fill per service month."""
    parts = []
    for t, date_col in (("inpatient_claims", "CLM_FROM_DT"), ("outpatient_claims", "CLM_FROM_DT"),
                        ("carrier_claims", "CLM_FROM_DT"), ("drug_events", "SRVC_DT")):
        parts.append(read_table(spark, data_dir, t).select(
            "DESYNPUF_ID", month_bucket(parse_packed_date(date_col)).alias("month")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.where(F.col("month").isNotNull() & F.col("DESYNPUF_ID").isNotNull())
    return (rows.groupBy("month")
            .agg(F.approx_count_distinct("DESYNPUF_ID", DISTINCT_RSD).cast("bigint").alias("members"))
            .orderBy("month"))


def payment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(claim_type, year, amount) for every non-NULL paid amount with a valid service date."""
    ip = read_table(spark, data_dir, "inpatient_claims").select(
        F.lit("inpatient").alias("claim_type"), parse_packed_date("CLM_FROM_DT").alias("d"),
        F.col("CLM_PMT_AMT").alias("amount"))
    op = read_table(spark, data_dir, "outpatient_claims").select(
        F.lit("outpatient").alias("claim_type"), parse_packed_date("CLM_FROM_DT").alias("d"),
        F.col("CLM_PMT_AMT").alias("amount"))
    car = line_long_form(read_table(spark, data_dir, "carrier_claims"), fields=()).select(
        F.lit("carrier").alias("claim_type"), parse_packed_date("CLM_FROM_DT").alias("d"),
        F.col("paid").alias("amount"))
    rx = read_table(spark, data_dir, "drug_events").select(
        F.lit("drug").alias("claim_type"), parse_packed_date("SRVC_DT").alias("d"),
        F.col("TOT_RX_CST_AMT").alias("amount"))
    rows = ip.unionByName(op).unionByName(car).unionByName(rx)
    return (rows.where(F.col("d").isNotNull() & F.col("amount").isNotNull())
            .select("claim_type", F.year("d").alias("year"), F.col("amount").cast("double")))


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of paid amounts per claim type and year."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (payment_values(spark, data_dir).groupBy("claim_type", "year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("claim_type", F.col("year").cast("int"), F.col("n").cast("bigint"),
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def drift(quantiles: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Year-over-year change of p50 and p90 per claim type; drifted above the threshold."""
    # One row per claim type and year: a tiny table after aggregation.
    w = Window.partitionBy("claim_type").orderBy("year")
    prev = quantiles.select(
        "claim_type", "year", "p50", "p90",
        F.lag("year").over(w).alias("py"), F.lag("p50").over(w).alias("pp50"),
        F.lag("p90").over(w).alias("pp90"))
    has_prev = prev.where(F.col("py") == F.col("year") - 1)

    def change(cur, old):
        return F.when(F.col(old) != 0, F.lit(100.0) * (F.col(cur) - F.col(old)) / F.col(old))

    out = has_prev.select("claim_type", "year", change("p50", "pp50").alias("p50_change_pct"),
                          change("p90", "pp90").alias("p90_change_pct"))
    drifted = F.coalesce(F.abs("p50_change_pct") > threshold_pct, F.lit(False)) | \
        F.coalesce(F.abs("p90_change_pct") > threshold_pct, F.lit(False))
    return out.withColumn("drifted", drifted)


def payment_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift(approx_payment_quantiles(spark, data_dir))
