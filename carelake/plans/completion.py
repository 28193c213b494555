"""How inpatient payments of a service month grow as late claims and corrections arrive.

Payments are kept like a ledger: in its month of receipt, each version of a
segment adds itself and takes back the version before. What was paid as of any
month is then a running sum of these changes, so no month's state is ever
computed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import month_bucket, parse_packed_date, safe_ratio
from carelake.plans.audits import utc_date
from carelake.sources.raw import read_table

MONEY = "decimal(22,2)"


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def receipt_changes(raw: DataFrame) -> DataFrame:
    """``service_month, development_month, segments, paid``: what the receipts of each month
    change. Receipts before the service month count in its first month."""
    versions = (raw.where(F.col("CLM_ID").isNotNull())
                .select("CLM_ID", "SEGMENT", "RECEIVED_TS", month_bucket(parse_packed_date("CLM_FROM_DT")).alias("month"),
                        F.coalesce(F.col("CLM_PMT_AMT"), F.lit(0)).cast(MONEY).alias("paid"))
                .dropDuplicates(["CLM_ID", "SEGMENT", "RECEIVED_TS"]))
    own = F.struct("month", F.lit(1).alias("segments"), "paid")
    earlier = F.lag(F.struct("month", "paid")).over(Window.partitionBy("CLM_ID", "SEGMENT").orderBy("RECEIVED_TS"))
    taken_back = F.struct(F.col("earlier.month").alias("month"), F.lit(-1).alias("segments"),
                          (-F.col("earlier.paid")).cast(MONEY).alias("paid"))
    changes = versions.withColumn("earlier", earlier).select(
        month_bucket(utc_date("RECEIVED_TS")).alias("received"), F.inline(F.array(own, taken_back)))
    age = F.greatest(F.lit(0), _months_between(F.col("received"), F.col("month")))
    return (changes.where(F.col("month").isNotNull())
            .groupBy(F.col("month").alias("service_month"), age.alias("development_month"))
            .agg(F.sum("segments").alias("segments"), F.sum("paid").cast(MONEY).alias("paid")))


def completion_triangle(raw: DataFrame) -> DataFrame:
    """Segments and payments of each service month as of the end of each later month."""
    changes = receipt_changes(raw)
    last = (raw.where(F.col("CLM_ID").isNotNull()).agg(F.max("RECEIVED_TS").alias("latest"))
            .select(month_bucket(utc_date("latest")).alias("last")))
    # ``last`` is a single row.
    months = (changes.select("service_month").distinct().crossJoin(F.broadcast(last))
              .withColumn("age", _months_between(F.col("last"), F.col("service_month"))).where(F.col("age") >= 0)
              .select("service_month", F.explode(F.sequence(F.lit(0), F.col("age"))).alias("development_month")))
    so_far = Window.partitionBy("service_month").orderBy("development_month")
    totals = months.join(changes, ["service_month", "development_month"], "left").select(
        "service_month", "development_month",
        F.coalesce(F.sum("segments").over(so_far), F.lit(0)).cast("bigint").alias("segments"),
        F.coalesce(F.sum("paid").over(so_far), F.lit(0)).cast(MONEY).alias("paid"))
    final = F.last("paid").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return totals.select("*", safe_ratio(F.col("paid"), final).alias("completion"))


def payment_completion_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    return completion_triangle(read_table(spark, data_dir, "inpatient_claims"))


def reserve_estimate(triangle: DataFrame, valuation_month: str = "2010-12-01") -> DataFrame:
    """Expected final payments of each service month as known in ``valuation_month`` (or the
    triangle's last month, if earlier), from how earlier months grew at the same age.

    The triangle holds one row per pair of months, so its factors are few.
    """
    received = F.add_months("service_month", F.col("development_month"))
    last = triangle.agg(F.least(F.lit(valuation_month).cast("date"), F.max(received)).alias("valued"))
    known = (triangle.crossJoin(F.broadcast(last)).where(F.col("service_month") <= F.col("valued"))
             .withColumn("age", _months_between(F.col("valued"), F.col("service_month"))))
    by_age = Window.partitionBy("service_month").orderBy("development_month")
    steps = known.withColumn("next", F.lead("paid").over(by_age)).where(F.col("development_month") < F.col("age"))
    growth = steps.groupBy("development_month").agg(
        F.coalesce(safe_ratio(F.sum("next"), F.sum("paid")), F.lit(1.0)).alias("factor"))
    # The product of all factors from an age on.
    later = Window.orderBy(F.desc("development_month"))
    factors = growth.select(F.col("development_month").alias("age"), F.aggregate(
        F.collect_list("factor").over(later), F.lit(1.0), lambda product, f: product * f).alias("growth"))
    months = known.groupBy("service_month", "age").agg(
        F.max(F.when(F.col("development_month") == F.col("age"), F.col("paid"))).alias("paid_to_date"),
        F.max_by("paid", "development_month").alias("actual_final"))
    final = F.col("paid_to_date").cast("double") * F.coalesce("growth", F.lit(1.0))
    return months.join(factors, "age", "left").select(
        "service_month", "paid_to_date", final.alias("estimated_final"),
        F.round(final - F.col("paid_to_date").cast("double"), 2).cast(MONEY).alias("reserve"), "actual_final")


def claims_reserve_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reserve_estimate(payment_completion_triangle(spark, data_dir))
