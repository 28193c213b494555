"""Released member data: group sizes and nothing lost. Members are made up for the tests."""

import datetime as dt
import random
from collections import Counter

from carelake.plans.release import ATTRIBUTES, release_members
from carelake.schemas import FLAG_COLUMNS


def _released(spark, count, k):
    rng = random.Random(1)
    rows = [(str(i), rng.choice([None, dt.date(rng.randrange(1915, 1950), 2, 3)]), rng.choice("MF"),
             rng.choice(["1", "1", "1", "2", None]), rng.choice(["01", "01", "05", "33", None]),
             *(rng.random() < 0.5 for _ in FLAG_COLUMNS)) for i in range(count)]
    schema = ("beneficiary_id string, birth_date date, sex string, race_cd string, state_cd string, "
              + ", ".join(f"{c} boolean" for c in FLAG_COLUMNS))
    released, withheld = release_members(spark.createDataFrame(rows, schema), k)
    return rows, released.collect(), withheld.first().withheld


def _expected_steps(rows, k):
    left = [(None if r[1] is None else r[1].year // 10 * 10, *r[2:5]) for r in rows]
    released = Counter()
    for step, kept in enumerate((4, 3, 2, 0), 1):
        sizes = Counter(r[:kept] for r in left)
        released.update((step, *r[:kept], *[None] * (4 - kept)) for r in left if sizes[r[:kept]] >= k)
        left = [r for r in left if sizes[r[:kept]] < k]
    return released, len(left)


def test_every_group_has_k_members(spark):
    for count, k in ((400, 11), (9, 4), (5, 11)):
        rows, released, withheld = _released(spark, count, k)
        assert (Counter(tuple(r[:5]) for r in released), withheld) == _expected_steps(rows, k)
        assert all(n >= k for n in Counter(tuple(r[c] for c in ATTRIBUTES) for r in released).values())
