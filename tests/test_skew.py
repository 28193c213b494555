"""The skew-safe next-stay lookup equals the plain per-member window, also for a hot member."""

import datetime as dt
import random

from carelake.plans import marts


def test_block_lookup_equals_window_on_a_hot_member(spark):
    # Made-up admissions: one member with thousands of stays, many on the same
    # day, some without a discharge date, plus a few ordinary members.
    rnd = random.Random(5)
    rows = []
    start = dt.date(2008, 1, 1)
    claim = 0
    for member, stays in (("HOT", 4000), ("A", 3), ("B", 1), ("C", 7)):
        for _ in range(stays):
            claim += 1
            adm = start + dt.timedelta(days=rnd.randrange(0, 400))
            dis = None if rnd.random() < 0.05 else adm + dt.timedelta(days=rnd.randrange(0, 12))
            rows.append((member, claim, adm, dis, 3, "291", "4280"))
    adm = spark.createDataFrame(rows, "beneficiary_id string, claim_id bigint, admission_date date, "
                                      "discharge_date date, length_of_stay_days int, drg_cd string, "
                                      "primary_dx string")
    safe = marts.readmissions(adm, skew_safe=True)
    plain = marts.readmissions(adm, skew_safe=False)
    assert safe.count() == len(rows)
    assert safe.exceptAll(plain).count() == 0 and plain.exceptAll(safe).count() == 0


def test_block_lookup_equals_window_on_sample(spark, sf001):
    adm = marts.admission_fact(spark, sf001)
    safe = marts.readmissions(adm, skew_safe=True)
    plain = marts.readmissions(marts.admissions(
        marts.stage_inpatient_claims(spark, sf001), co_partition=True), skew_safe=False)
    assert safe.exceptAll(plain).count() == 0 and plain.exceptAll(safe).count() == 0


def test_running_by_block_equals_plain_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from carelake.operators.intervals import running_by_block

    # Made-up events: one hot key with many rows per day, and a few small keys.
    rnd = random.Random(11)
    rows = [(k, dt.date(2009, 1, 1) + dt.timedelta(days=rnd.randrange(0, 60)), i, rnd.randrange(-5, 50))
            for i, k in enumerate(["HOT"] * 3000 + ["x"] * 5 + ["y"] * 2)]
    df = spark.createDataFrame(rows, "k string, d date, id int, v int")
    got = running_by_block(df, ["k"], "d", [F.col("id")],
                           [("s_in", "sum", F.col("v"), True), ("m_ex", "max", F.col("v"), False)])
    w = Window.partitionBy("k").orderBy("d", "id")
    exp = df.select("*", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s_in"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m_ex"))
    got = got.select(*exp.columns)
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0


def test_any_within_matches_brute_force(spark):
    from carelake.plans import readmission_views

    # Made-up admissions, some discharged before they were admitted and many
    # sharing an admission day, to exercise the exclusion of the stay itself.
    rnd = random.Random(23)
    rows = []
    for i in range(600):
        member = f"M{rnd.randrange(0, 12)}"
        adm = dt.date(2009, 1, 1) + dt.timedelta(days=rnd.randrange(0, 120))
        dis = None if rnd.random() < 0.05 else adm + dt.timedelta(days=rnd.randrange(-8, 10))
        rows.append((member, i, adm, dis, 1, "291", "4280"))
    adm_df = spark.createDataFrame(rows, "beneficiary_id string, claim_id bigint, admission_date date, "
                                         "discharge_date date, length_of_stay_days int, drg_cd string, "
                                         "primary_dx string")
    got = {r.index_claim_id: r.first_readmit_days
           for r in readmission_views.any_within(adm_df, marts.readmissions(adm_df)).collect()}
    for m, c, a, d, *_ in rows:
        gaps = [(a2 - d).days for m2, c2, a2, *_ in rows
                if d is not None and m2 == m and c2 != c and 1 <= (a2 - d).days <= 30]
        assert got[c] == (min(gaps) if gaps else None), c
