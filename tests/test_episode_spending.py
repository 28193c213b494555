"""Episode spending against a direct sum. Stays and payments are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from carelake.plans.costs import COST_TYPES
from carelake.plans.episode_spending import AMOUNTS, spending_of_stays


def test_sums_equal_a_direct_comparison(spark):
    rng = random.Random(9)

    def day():
        return dt.date(2009, 1, 1) + dt.timedelta(rng.randrange(120))

    members = ["hot"] * 6 + ["a", "b", "c"]
    rows = {kind: [(rng.choice(members), day(), rng.choice([None, Decimal(rng.randrange(-500, 5000)) / 100]))
                   for _ in range(150)] for kind, _ in COST_TYPES}
    stays = [(rng.choice([*members, "no claims"]), i, *((a, a + dt.timedelta(rng.choice([0, 3, 40, -50])))))
             for i, a in enumerate(day() for _ in range(60))]
    frames = {kind: spark.createDataFrame(r, "beneficiary_id string, service_date date, paid decimal(12,2)")
              for kind, r in rows.items()}
    got = spending_of_stays(spark.createDataFrame(
        stays, "beneficiary_id string, index_claim_id long, first_day date, last_day date"), frames).collect()
    assert len(got) == len(stays)
    for r in got:
        end = r.last_day + dt.timedelta(30)
        assert [r[name] for name in AMOUNTS] == [
            sum((paid or 0 for m, d, paid in rows[kind] if m == r.beneficiary_id and r.first_day <= d <= end), Decimal(0))
            for kind, _ in COST_TYPES]
