"""What health plans receive: their share of the claims, and payments by risk.

A plan answers for a member only on the days that the member's plan history
gives it, so both jobs read that history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import completed_years, count_flags, parse_packed_date, safe_ratio
from carelake.plans.claims import CLAIM_TABLES, carrier_paid, service_rows
from carelake.plans.costs import MONEY
from carelake.plans.enrollment import plan_history, with_plan
from carelake.plans.readmission_views import age_band
from carelake.plans.staging import stage_beneficiaries
from carelake.schemas import FLAG_COLUMNS, MEMBER_YEAR_KEY, MEMBER_YEARS
from carelake.session import cut_lineage, output_path, write_table
from carelake.sources.raw import data_key, read_table

RISK_GROUP = ["year", "sex", "age_band", "chronic_condition_count"]


def by_plan(claims: DataFrame, history: DataFrame, date: str) -> DataFrame:
    """``claims`` with all columns, the ``plan_id`` of the member on the packed ``date``, and ``insured``."""
    dated = claims.select("*", F.col("DESYNPUF_ID").alias("beneficiary_id"), parse_packed_date(date).alias("_day"))
    return with_plan(dated, history, "_day").select(
        F.col("plan_id").isNotNull().alias("insured"), "plan_id", *claims.columns)


def write_extracts(claims: DataFrame, path: str) -> DataFrame:
    """Write one folder per plan below ``insured=true``, and rows without a plan below
    ``insured=false``, in place of what was there. Rows of one plan are gathered into few
    files; a plan too large for one task is split."""
    write_table(claims.hint("rebalance", F.col("plan_id")), path, partition_by=("insured", "plan_id"))
    # With its schema, or plan names made of digits would be read as numbers.
    return claims.sparkSession.read.schema(claims.schema).parquet(path)


def plan_data_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each plan's extract of every claim table; rows, members and payments in each."""
    history = cut_lineage(plan_history(read_table(spark, data_dir, "plan_enrollment")))
    summaries = []
    for table in CLAIM_TABLES:
        claims = read_table(spark, data_dir, table)
        written = write_extracts(by_plan(claims, history, "SRVC_DT" if table == "drug_events" else "CLM_FROM_DT"),
                                 output_path(spark, "plan_extracts", data_key(data_dir), table))
        paid = (carrier_paid(written) if table == "carrier_claims"
                else F.col("TOT_RX_CST_AMT" if table == "drug_events" else "CLM_PMT_AMT"))
        summaries.append(written.groupBy("plan_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct("DESYNPUF_ID").alias("members"),
            F.coalesce(F.sum(paid.cast(MONEY)), F.lit(0)).cast(MONEY).alias("paid"))
            .select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, summaries)


def member_months(history: DataFrame, years: tuple[int, ...] = MEMBER_YEARS) -> DataFrame:
    """``beneficiary_id, plan_id, month`` for each month on whose first day the member has a plan."""
    first = F.greatest(F.add_months(F.trunc(F.date_sub("from_date", 1), "month"), 1), F.make_date(
        F.lit(min(years)), F.lit(1), F.lit(1)))
    last = F.least("to_date", F.make_date(F.lit(max(years)), F.lit(12), F.lit(1)))  # NULL, an open end, is skipped
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    return history.select("beneficiary_id", "plan_id", F.explode(months).alias("month"))


def capitation(history: DataFrame, member_years: DataFrame, costs: DataFrame) -> DataFrame:
    """Per plan and year: member-months, their cost, and what they would have brought had each
    been paid the mean cost of its risk group.

    ``costs`` holds payments as ``beneficiary_id, service_date, paid``. Months are summed per
    plan and risk group before groups are compared, so a mean is taken over one row per plan.
    """
    monthly = costs.groupBy("beneficiary_id", F.trunc("service_date", "month").alias("month")).agg(
        F.sum(F.col("paid").cast(MONEY)).alias("cost"))
    age = completed_years("birth_date", F.make_date("calendar_year", F.lit(12), F.lit(31)))
    groups = member_years.dropDuplicates(MEMBER_YEAR_KEY).select(
        "beneficiary_id", F.col("calendar_year").alias("year"), "sex", age_band(age).alias("age_band"),
        count_flags(FLAG_COLUMNS).alias("chronic_condition_count"))
    cells = (member_months(history).join(monthly, ["beneficiary_id", "month"], "left")
             .groupBy("beneficiary_id", "plan_id", F.year("month").alias("year"))
             .agg(F.count(F.lit(1)).alias("member_months"), F.sum("cost").alias("cost"))
             .join(groups, ["beneficiary_id", "year"], "left").groupBy("plan_id", *RISK_GROUP)
             .agg(F.sum("member_months").alias("member_months"),
                  F.coalesce(F.sum("cost"), F.lit(0)).cast(MONEY).alias("cost")))
    group = Window.partitionBy(*RISK_GROUP)
    mean = F.sum("cost").over(group).cast("double") / F.sum("member_months").over(group)
    return (cells.withColumn("capitation", mean * F.col("member_months")).groupBy("plan_id", "year")
            .agg(F.sum("member_months").alias("member_months"), F.sum("cost").cast(MONEY).alias("cost"),
                 F.sum("capitation").alias("capitation"))
            .select("*", safe_ratio("cost", "capitation").alias("loss_ratio")))


def plan_risk_capitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments by age, sex and illness against the cost of care, per plan and year."""
    costs = reduce(DataFrame.unionByName, (
        df.select("beneficiary_id", "service_date", F.col("paid").cast(MONEY).alias("paid"))
        for df in service_rows(spark, data_dir).values()))
    return capitation(plan_history(read_table(spark, data_dir, "plan_enrollment")),
                      stage_beneficiaries(spark, data_dir), costs)
