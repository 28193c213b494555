"""Encounter fact: every claim row of a member in the one stay or visit it belongs to.

Hospital rows that share a day form a stay, which also takes the member's other
claims of those days. Whatever is left forms one visit per day. Rows are summed
per member and day first, so a member with very many claims is never brought
together as more than one row per day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import parse_packed_date
from carelake.operators.intervals import latest_value
from carelake.plans.claims import inpatient_current, service_rows
from carelake.plans.costs import MONEY
from carelake.session import output_path, write_table
from carelake.sources.raw import data_key

COUNTS = ("inpatient_rows", "outpatient_rows", "carrier_rows")


def stay_periods(inpatient: DataFrame) -> DataFrame:
    """``beneficiary_id, start_date, end_date``: the longest periods of days that hospital rows
    (``service_date`` through ``last_date``) cover by sharing days, directly or through others."""
    days = inpatient.groupBy("beneficiary_id", "service_date").agg(
        F.max(F.greatest("service_date", "last_date")).alias("last_date"))
    order = Window.partitionBy("beneficiary_id").orderBy("service_date")
    covered = F.max("last_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = days.withColumn("opens", (covered.isNull() | (covered < F.col("service_date"))).cast("int"))
    return (opened.withColumn("period", F.sum("opens").over(order)).groupBy("beneficiary_id", "period")
            .agg(F.min("service_date").alias("start_date"), F.max("last_date").alias("end_date")).drop("period"))


def encounters(inpatient: DataFrame, outpatient: DataFrame, carrier: DataFrame) -> DataFrame:
    """One row per encounter from claim rows ``beneficiary_id, service_date, paid``;
    ``inpatient`` also has ``last_date``, which counts only if it is later."""
    rows = reduce(DataFrame.unionByName, (
        df.select("beneficiary_id", F.col("service_date").alias("day"), F.col("paid").cast(MONEY).alias("paid"),
                  *(F.lit(int(name == own)).alias(name) for name in COUNTS))
        for own, df in zip(COUNTS, (inpatient, outpatient, carrier))))
    days = rows.groupBy("beneficiary_id", "day").agg(
        F.sum("paid").alias("paid"), *(F.sum(name).alias(name) for name in COUNTS))
    starts = stay_periods(inpatient).select(
        "beneficiary_id", F.col("start_date").alias("day"), F.struct("start_date", "end_date").alias("stay"))
    placed = latest_value(days, starts, ["beneficiary_id"], "day", "stay")
    inside = F.coalesce(F.col("stay.end_date") >= F.col("day"), F.lit(False))
    kind = (F.when(F.col("inpatient_rows") > 0, "inpatient").when(F.col("outpatient_rows") > 0, "outpatient")
            .otherwise("professional"))
    return (placed.select("*", F.when(inside, F.col("stay.start_date")).otherwise(F.col("day")).alias("start_date"),
                          F.when(inside, F.col("stay.end_date")).otherwise(F.col("day")).alias("end_date"))
            .groupBy("beneficiary_id", "start_date", "end_date")
            .agg(*(F.sum(name).alias(name) for name in COUNTS),
                 F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid"))
            .select("beneficiary_id", "start_date", "end_date", kind.alias("encounter_type"), *COUNTS, "paid"))


def build_fct_encounter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the encounter fact, replacing the previous one."""
    rows = service_rows(spark, data_dir)
    inpatient = inpatient_current(spark, data_dir, ("DESYNPUF_ID", "CLM_FROM_DT", "CLM_THRU_DT", "CLM_PMT_AMT")).select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), parse_packed_date("CLM_FROM_DT").alias("service_date"),
        parse_packed_date("CLM_THRU_DT").alias("last_date"), F.col("CLM_PMT_AMT").alias("paid")
    ).where("beneficiary_id IS NOT NULL AND service_date IS NOT NULL")
    return write_table(encounters(inpatient, rows["outpatient"], rows["carrier"]),
                       output_path(spark, "marts", data_key(data_dir), "fct_encounter"))
