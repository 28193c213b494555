"""What a hospital stay costs in all, follow-up care included.

A member's payments are summed per day and turned into running totals. A stay's
costs are the difference of two totals, so no claim is compared with any stay:
the work is one row per member and day, whatever the number of stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.relational import filter_eligible
from carelake.plans.claims import service_rows
from carelake.plans.costs import COST_TYPES, MONEY
from carelake.plans.marts import admission_fact, readmissions

AMOUNTS = [name for _, name in COST_TYPES]


def spending_of_stays(stays: DataFrame, rows: dict[str, DataFrame], days_after: int = 30) -> DataFrame:
    """``stays`` (with ``first_day`` and ``last_day``) with the sum of each cost type from
    the first day through ``days_after`` days after the last. Periods may overlap."""
    daily = reduce(DataFrame.unionByName, (rows[kind].select(
        "beneficiary_id", F.col("service_date").alias("day"),
        *(F.when(F.lit(name == own), F.col("paid")).cast(MONEY).alias(name) for name in AMOUNTS))
        for kind, own in COST_TYPES))
    # Each stay asks for the total before its first day (to subtract) and on its last.
    before = F.date_sub("first_day", 1)
    end = F.greatest(F.date_add("last_day", days_after), before)
    asked = stays.select("beneficiary_id", "index_claim_id", F.inline(F.array(
        F.struct(before.alias("day"), F.lit(-1).alias("sign")), F.struct(end.alias("day"), F.lit(1).alias("sign")))))
    none = [F.lit(None).cast(MONEY).alias(name) for name in AMOUNTS]
    days = (daily.join(stays.select("beneficiary_id").distinct(), "beneficiary_id", "left_semi")
            .unionByName(asked.select("beneficiary_id", "day", *none))
            .groupBy("beneficiary_id", "day").agg(*(F.sum(name).alias(name) for name in AMOUNTS)))
    so_far = Window.partitionBy("beneficiary_id").orderBy("day")
    totals = days.select("beneficiary_id", "day", *(
        F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(MONEY).alias(name) for name in AMOUNTS))
    spent = asked.join(totals, ["beneficiary_id", "day"]).groupBy("beneficiary_id", "index_claim_id").agg(
        *(F.sum(F.col(name) * F.col("sign")).cast(MONEY).alias(name) for name in AMOUNTS))
    return stays.join(spent, ["beneficiary_id", "index_claim_id"])


def stay_episode_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of every claim type from each admission through 30 days after discharge."""
    stays = (filter_eligible(readmissions(admission_fact(spark, data_dir)))
             .where(F.col("index_discharge_date").isNotNull())
             .select("beneficiary_id", "index_claim_id", "is_30d_readmit",
                     F.col("index_admission_date").alias("first_day"), F.col("index_discharge_date").alias("last_day")))
    spent = spending_of_stays(stays, service_rows(spark, data_dir))
    total = reduce(lambda a, b: a + b, map(F.col, AMOUNTS))
    return spent.select("beneficiary_id", "index_claim_id", "is_30d_readmit", *AMOUNTS,
                        total.cast(MONEY).alias("total_paid"))
