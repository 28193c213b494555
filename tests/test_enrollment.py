"""Plan histories against a day-by-day version. All spans are made up for the tests."""

import datetime as dt
import random

import pytest

from carelake.plans.enrollment import plan_history, with_plan

SPANS = "DESYNPUF_ID string, ENRLMT_ID long, PLAN_ID string, EFF_DT int, END_DT int"
FIRST = dt.date(2009, 12, 20)


def _day(packed):
    try:
        return dt.datetime.strptime(str(packed), "%Y%m%d").date() if len(str(packed)) == 8 else None
    except ValueError:
        return None


def _daily(rows):
    plans = {}
    for member, number, plan, start, end in rows:
        first, last = _day(start), _day(end) or dt.date(2010, 3, 31)
        while first and first <= last:
            key = (member, first)
            plans[key] = max(plans.get(key, ()), (_day(start), number, plan))
            first += dt.timedelta(1)
    return {key: best[2] for key, best in plans.items()}


@pytest.fixture(scope="module")
def spans():
    rng = random.Random(11)

    def packed():
        return int(f"{FIRST + dt.timedelta(rng.randrange(60)):%Y%m%d}")

    rows = [(f"m{i % 40}", i, f"p{rng.randrange(3)}", rng.choice([packed(), packed(), packed(), 20100230, 2010101]),
             rng.choice([packed(), packed(), packed(), None, 20101301])) for i in range(200)]
    return rows + rows[:20]


def test_history_equals_a_daily_lookup(spark, spans):
    runs = plan_history(spark.createDataFrame(spans, SPANS)).collect()
    daily, last = {}, {}
    for r in sorted(runs, key=lambda r: (r.beneficiary_id, r.from_date)):
        member, day = r.beneficiary_id, r.from_date
        if member in last:
            end, plan = last[member]
            assert end is not None and end < day
            assert plan != r.plan_id or day - end > dt.timedelta(1)
        last[member] = (r.to_date, r.plan_id)
        while day <= (r.to_date or dt.date(2010, 3, 31)):
            daily[member, day] = r.plan_id
            day += dt.timedelta(1)
    assert daily == _daily(spans)


def test_plan_on_a_day(spark, spans):
    days = [(f"m{i}", FIRST + dt.timedelta(d)) for i in range(42) for d in range(-2, 70, 7)] + [("m1", None)]
    rows = spark.createDataFrame(days * 2, "beneficiary_id string, seen date")
    got = with_plan(rows, plan_history(spark.createDataFrame(spans, SPANS)), "seen").collect()
    daily = _daily(spans)
    assert len(got) == 2 * len(days)
    assert all(r.plan_id == daily.get((r.beneficiary_id, r.seen)) for r in got)


def test_rows_are_moved_once_to_find_their_plan(spark):
    rows = spark.range(9).selectExpr("CAST(id AS string) AS beneficiary_id", "DATE'2010-01-01' AS seen")
    history = spark.range(9).selectExpr(
        "CAST(id AS string) AS beneficiary_id", "'p' AS plan_id", "DATE'2009-01-01' AS from_date",
        "CAST(NULL AS date) AS to_date")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = with_plan(rows, history, "seen")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2  # the rows and the history
