"""Frequent condition sets against counting every subset. All stays are made up for the tests."""

import random
from collections import Counter
from itertools import combinations

import pytest

from carelake.plans.condition_sets import condition_set_rates, stay_conditions


def test_sets_equal_counting_every_subset(spark):
    rng = random.Random(8)
    stays = [(f"m{i % 30}", i, sorted({f"C{min(int(rng.expovariate(0.4)), 9)}" for _ in range(rng.randrange(7))}),
              rng.random() < 0.3) for i in range(300)]
    eligible = spark.createDataFrame([(m, i, r) for m, i, _, r in stays],
                                     "beneficiary_id string, index_claim_id long, is_30d_readmit boolean")
    conditions = spark.createDataFrame([(m, i, c) for m, i, c, _ in stays if c],
                                       "beneficiary_id string, claim_id long, conditions array<string>")
    held, seen = Counter(), Counter()
    for _, _, own, readmitted in stays:
        for size in range(1, len(own) + 1):
            for chosen in combinations(own, size):
                held[chosen] += 1
                seen[chosen] += readmitted
    overall = sum(r for *_, r in stays) / len(stays)
    got = {r.condition_set: r for r in condition_set_rates(eligible, conditions, least=5, percent=4).collect()}
    assert got.keys() == {",".join(c) for c, n in held.items() if n >= 12}
    for chosen, n in held.items():
        if n >= 12:
            r = got[",".join(chosen)]
            assert (r.set_size, r.stays, r.readmissions) == (len(chosen), n, seen[chosen])
            assert r.rate == pytest.approx(100 * seen[chosen] / n)
            assert r.lift == pytest.approx(seen[chosen] / n / overall)
    assert condition_set_rates(eligible.limit(0), conditions).count() == 0


def test_conditions_of_all_segments_whatever_the_spelling(spark):
    columns = [f"dx_{k}" for k in range(1, 11)]
    rows = [("a", 1, "428.0", " 25000"), ("a", 1, None, "v10"), ("a", 1, None, "v10"), ("b", 2, "", "999")]
    segments = spark.createDataFrame([(*r, *[None] * 8) for r in rows], "beneficiary_id string, claim_id long, "
                                     + ", ".join(f"{c} string" for c in columns))
    categories = spark.createDataFrame(
        [("4280", "C2"), ("250.00", "C1"), ("V10", "C1"), ("V10", "C3"), ("V10", "C3"), ("777", "C9")],
        "DGNS_CD string, CATEGORY_CD string")
    assert [tuple(r) for r in stay_conditions(segments, categories).collect()] == [("a", 1, ["C1", "C2", "C3"])]
