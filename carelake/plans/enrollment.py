"""Health-plan membership: one history per member, and the plan on a given day.

Enrollment spans overlap, repeat or never end. On each day the span that started
last applies, so an older span applies again once a newer one has ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import parse_packed_date
from carelake.session import output_path, write_table
from carelake.sources.raw import data_key, read_table


def plan_history(enrollment: DataFrame) -> DataFrame:
    """``beneficiary_id, plan_id, from_date, to_date``: a member's longest runs of days on
    one plan; ``to_date`` is NULL while the run is open.

    Spans of equal dates are reduced to the one that counts before they meet, so
    what a member brings together is bounded by the calendar, not by repeated
    rows. Plans can change only where a span starts or the day after one ends;
    the plan is found at each such day, and days without a change are dropped.
    """
    spans = (enrollment.select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), F.unix_date(parse_packed_date("EFF_DT")).alias("start"),
        F.unix_date(parse_packed_date("END_DT")).alias("end"), F.struct("ENRLMT_ID", "PLAN_ID").alias("enrolled"))
        .where(F.col("start").isNotNull() & (F.col("end").isNull() | (F.col("end") >= F.col("start"))))
        .groupBy("beneficiary_id", "start", "end").agg(F.max("enrolled").alias("enrolled")))
    members = spans.groupBy("beneficiary_id").agg(F.collect_list(F.struct("start", "enrolled", "end")).alias("spans"))

    def plan_on(day):
        covering = F.filter("spans", lambda s: (s["start"] <= day) & (s["end"].isNull() | (s["end"] >= day)))
        return F.array_max(covering)["enrolled"]["PLAN_ID"]

    ends = F.transform(F.filter("spans", lambda s: s["end"].isNotNull()), lambda s: s["end"] + 1)
    turns = F.array_sort(F.array_distinct(F.concat(F.transform("spans", lambda s: s["start"]), ends)))
    plans = members.select("beneficiary_id", F.transform(turns, lambda day: F.struct(
        day.alias("day"), plan_on(day).alias("plan"))).alias("plans"))
    changes = plans.select("beneficiary_id", F.filter("plans", lambda p, i: (i == 0) | ~p["plan"].eqNullSafe(
        F.get("plans", i - 1)["plan"])).alias("changes"))
    runs = changes.select("beneficiary_id", F.inline(F.transform("changes", lambda c, i: F.struct(
        c["plan"].alias("plan_id"), F.date_from_unix_date(c["day"]).alias("from_date"),
        F.date_from_unix_date(F.get("changes", i + 1)["day"] - 1).alias("to_date")))))
    return runs.where(F.col("plan_id").isNotNull())


def with_plan(rows: DataFrame, history: DataFrame, date: str) -> DataFrame:
    """``rows`` with the ``plan_id`` of their ``beneficiary_id`` on ``date``; NULL without a plan.

    A member's runs in ``history`` never overlap, so a row meets one at most and
    wide rows are moved once; a member with many rows is spread by adaptive execution.
    """
    runs = history.select(F.col("beneficiary_id").alias("_member"), "plan_id", "from_date", "to_date")
    insured = ((F.col("beneficiary_id") == F.col("_member")) & (F.col(date) >= F.col("from_date"))
               & (F.col("to_date").isNull() | (F.col(date) <= F.col("to_date"))))
    return rows.join(runs, insured, "left").select(*[rows[c] for c in rows.columns], "plan_id")


def build_plan_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the plan history of all members, replacing the previous one."""
    return write_table(plan_history(read_table(spark, data_dir, "plan_enrollment")),
                       output_path(spark, "marts", data_key(data_dir), "plan_attribution"))
