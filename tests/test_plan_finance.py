"""Plan extracts and capitation against direct versions. All rows are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from carelake.plans.plan_finance import by_plan, capitation, member_months, write_extracts
from carelake.schemas import FLAG_COLUMNS

HISTORY = "beneficiary_id string, plan_id string, from_date date, to_date date"
RUNS = [("a", "007", dt.date(2007, 11, 3), dt.date(2008, 3, 1)), ("a", "P2", dt.date(2008, 3, 2), None),
        ("b", "P2", dt.date(2008, 5, 2), dt.date(2008, 5, 31)), ("c", "007", dt.date(2010, 11, 1), dt.date(2012, 1, 1)),
        ("d", "P3", dt.date(2009, 1, 1), dt.date(2009, 12, 31)), ("e", "P3", dt.date(2011, 1, 1), None)]


def _plan(member, day):
    return next((p for m, p, a, b in RUNS if m == member and day and a <= day <= (b or dt.date.max)), None)


MONTHS = [dt.date(y, m, 1) for y in (2008, 2009, 2010) for m in range(1, 13)]


def test_months_with_a_plan_on_their_first_day(spark):
    got = member_months(spark.createDataFrame(RUNS, HISTORY)).collect()
    assert sorted(map(tuple, got)) == sorted(
        (m, _plan(m, month), month) for m in "abcde" for month in MONTHS if _plan(m, month))


def test_each_row_lies_in_one_extract(spark, tmp_path):
    claims = [("a", 20080301, 1), ("a", 20080302, 2), ("a", 20080302, 2), ("a", 2008030, 3), ("b", 20080501, 4),
              (None, 20080505, 5), ("b", None, 6), ("x", 20080505, 7), ("d", 20091231, 8)]
    frame = spark.createDataFrame(claims, "DESYNPUF_ID string, CLM_FROM_DT int, CLM_ID long")
    history = spark.createDataFrame(RUNS, HISTORY)
    expected = {1: "007", 2: "P2", 8: "P3"}
    for _ in range(2):  # a rerun replaces the extracts
        written = write_extracts(by_plan(frame, history, "CLM_FROM_DT"), str(tmp_path / "claims"))
        assert sorted((r.CLM_ID, r.plan_id, r.insured) for r in written.collect()) == [
            (n, expected.get(n), n in expected) for _, _, n in sorted(claims, key=lambda c: c[2])]
    own = spark.read.parquet(str(tmp_path / "claims" / "insured=true" / "plan_id=P2"))
    assert own.columns == frame.columns and own.count() == 2


def test_capitation_is_the_mean_cost_of_the_risk_group(spark):
    rng = random.Random(3)
    people = [(m, year, dt.date(1940, 12, 31) if m != "d" else None, rng.choice(["F", None]), m == "c")
              for m in "acd" for year in (2008, 2009, 2010)]
    people.append(people[0])  # a repeated row
    members = spark.createDataFrame(
        [(*p[:4], *[p[4] and i < 2 for i in range(len(FLAG_COLUMNS))]) for p in people],
        "beneficiary_id string, calendar_year int, birth_date date, sex string, "
        + ", ".join(f"{name} boolean" for name in FLAG_COLUMNS))
    costs = [(m, dt.date(2008, 1, 1) + dt.timedelta(rng.randrange(1090)), Decimal(rng.randrange(9999)) / 100)
             for m in "aabcdex" for _ in range(60)]
    got = capitation(spark.createDataFrame(RUNS, HISTORY), members,
                     spark.createDataFrame(costs, "beneficiary_id string, service_date date, paid decimal(12,2)"))
    risk = {(m, y): (y, born, sex, ill) for m, y, born, sex, ill in people}
    months = [(m, _plan(m, d), d, risk.get((m, d.year), d.year),
               sum((p for who, day, p in costs if who == m and day.replace(day=1) == d), Decimal(0)))
              for m in "abcde" for d in MONTHS if _plan(m, d)]
    groups, plans = defaultdict(list), defaultdict(lambda: [0, Decimal(0), 0.0])
    for _, _, _, group, cost in months:
        groups[group].append(cost)
    for _, plan, day, group, cost in months:
        total = plans[plan, day.year]
        total[0], total[1] = total[0] + 1, total[1] + cost
        total[2] += float(sum(groups[group])) / len(groups[group])
    rows = {(r.plan_id, r.year): r for r in got.collect()}
    assert rows.keys() == plans.keys()
    for key, (n, cost, due) in plans.items():
        assert (rows[key].member_months, rows[key].cost) == (n, cost)
        assert rows[key].capitation == pytest.approx(due)
        assert rows[key].loss_ratio == (pytest.approx(float(cost) / due) if due else None)
