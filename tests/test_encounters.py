"""Encounters against a day-by-day version. All claims are made up for the tests."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from carelake.plans.encounters import encounters

ROWS = "beneficiary_id string, service_date date, last_date date, paid decimal(12,2)"


def _expected(inpatient, outpatient, carrier):
    covered = defaultdict(set)
    for member, first, last, _ in inpatient:
        covered[member].add((first, max(first, last or first)))
    merged = defaultdict(list)
    for member, spans in covered.items():
        for first, last in sorted(spans):
            if merged[member] and first <= merged[member][-1][1]:
                merged[member][-1][1] = max(last, merged[member][-1][1])
            else:
                merged[member].append([first, last])
    found = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for kind, rows in enumerate((inpatient, outpatient, carrier)):
        for member, day, _, paid in rows:
            period = next(((a, b) for a, b in merged[member] if a <= day <= b), (day, day))
            found[member, *period][kind] += 1
            found[member, *period][3] += paid or 0
    return sorted((*key, "inpatient" if n[0] else "outpatient" if n[1] else "professional", *n)
                  for key, n in found.items())


def test_encounters_equal_a_daily_assignment(spark):
    rng = random.Random(4)

    def claims(n, stay):
        rows = []
        for _ in range(n):
            day = dt.date(2009, 1, 1) + dt.timedelta(rng.randrange(150))
            last = day + dt.timedelta(rng.choice([-3, 0, 1, 4, 9])) if stay and rng.random() < 0.9 else None
            rows.append((rng.choice("aaabcdef"), day, last, rng.choice([None, Decimal(rng.randrange(-99, 9999)) / 100])))
        return rows + rows[:3]

    rows = claims(60, True), claims(150, False), claims(200, False)
    got = encounters(*(spark.createDataFrame(r, ROWS) for r in rows)).collect()
    assert sorted(map(tuple, got)) == _expected(*rows)


def test_no_claims_no_encounters(spark):
    assert encounters(*[spark.createDataFrame([], ROWS)] * 3).count() == 0
