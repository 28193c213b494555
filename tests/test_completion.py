"""Payment completion against a recomputation at each month's end. Claims are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from carelake.plans.completion import completion_triangle, reserve_estimate


def _months(year, month, count):
    for i in range(count):
        yield dt.date(year + (month - 1 + i) // 12, (month - 1 + i) % 12 + 1, 1)


def test_triangle_equals_the_state_at_each_month_end(spark):
    rng = random.Random(4)
    rows = []
    for i in range(300):
        received = dt.datetime(2009, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 500))
        rows.append((rng.choice([None, *range(60)]), rng.randrange(2), received,
                     rng.choice([20090115, 20090220, 20090331, 20091105, 20090230, None, 20120101]),
                     rng.choice([None, Decimal("10.50"), Decimal("-3.00"), Decimal("0.00")])))
    rows = list({r[:3]: r for r in rows}.values())
    rows += rows[:30]
    got = {(r.service_month, r.development_month): (r.segments, r.paid, r.completion) for r in completion_triangle(
        spark.createDataFrame(rows, "CLM_ID long, SEGMENT int, RECEIVED_TS timestamp, CLM_FROM_DT int, "
                                    "CLM_PMT_AMT decimal(12,2)")).collect()}
    claims = [r for r in rows if r[0] is not None]
    latest = max(r[2] for r in claims)
    expected = {}
    for service in {dt.date(d // 10000, d // 100 % 100, 1) for *_, d, _ in claims if d and d != 20090230}:
        ends = [m for m in _months(service.year, service.month, 60) if m <= latest.date()]
        for age, month in enumerate(ends):
            after = next(m for m in _months(month.year, month.month, 2) if m > month)
            current = {}
            for r in sorted((r for r in claims if r[2].date() < after), key=lambda r: r[2]):
                current[r[:2]] = r
            mine = [r for r in current.values() if r[3] and r[3] != 20090230 and r[3] // 100 == service.year * 100 + service.month]
            expected[service, age] = (len(mine), sum((r[4] or Decimal(0) for r in mine), Decimal(0)))
    assert {k: v[:2] for k, v in got.items()} == expected
    for (service, age), (_, paid, completion) in got.items():
        final = max((a, v[1]) for (s, a), v in expected.items() if s == service)[1]
        assert completion == (None if final == 0 else float(paid) / float(final))


def test_reserve_follows_the_growth_of_earlier_months(spark):
    months = [dt.date(2010, m, 1) for m in range(1, 6)]
    paid = {0: [100, 150, 165, 165, 170], 1: [200, 300, 330, 330], 2: [0, 90, 99], 3: [80, 500], 4: [7]}
    rows = [(months[m], age, Decimal(p)) for m, ps in paid.items() for age, p in enumerate(ps)]
    table = spark.createDataFrame(rows, "service_month date, development_month int, paid decimal(22,2)")
    got = {r.service_month: r for r in reserve_estimate(table, "2010-04-01").collect()}
    # Known in April: growth 450/300 plus 90/0 at age 0, 165/150 at age 1 with 330/300, 165/165 at age 2.
    first, second, third = (150 + 300 + 90) / 300, 495 / 450, 1.0
    assert sorted(got) == months[:4]
    for month, paid_now, growth, final in ((0, 165, 1, 170), (1, 330, third, 330), (2, 90, second, 99),
                                           (3, 80, first * second, 500)):
        r = got[months[month]]
        assert (r.paid_to_date, r.actual_final) == (paid_now, final)
        assert abs(r.estimated_final - paid_now * growth) < 1e-9
        assert abs(float(r.reserve) - paid_now * (growth - 1)) <= 0.005 + 1e-9
