"""Jobs without an exact SQL answer: checked by laws, brute force or held-out accuracy."""

import hashlib
import hmac
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelake.operators.graph import pagerank
from carelake.plans import distributions, learning, masking, readmission_views
from carelake.plans.marts import admission_fact
from carelake.session import output_path
from carelake.sources.raw import read_table


def test_hmac_matches_python(spark):
    key = "made-up key for the test"
    ids = ["A1B2C3D4E5F60718", "", "ünïcode", None]
    df = spark.createDataFrame([(i,) for i in ids], "v string")
    got = [r.m for r in df.select(masking.hmac_sha256_hex(F.col("v"), key).alias("m")).collect()]
    exp = [None if i is None else hmac.new(key.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ids]
    assert got == exp
    long_key = "k" * 100
    got = df.select(masking.hmac_sha256_hex(F.col("v"), long_key).alias("m")).first().m
    assert got == hmac.new(long_key.encode(), ids[0].encode(), hashlib.sha256).hexdigest()


def test_masked_tables_keep_rows(spark, sf0001):
    spark.conf.set("carelake.mask.key", "made-up key for the test")
    mapping = masking.masked_member_ids(spark, sf0001)
    assert mapping.count() == mapping.select("DESYNPUF_ID").distinct().count()
    masked = spark.read.parquet(output_path(spark, "masked", "inpatient_claims"))
    raw = read_table(spark, sf0001, "inpatient_claims")
    assert masked.count() == raw.count()
    joined = raw.select("CLM_ID", "DESYNPUF_ID").join(mapping, "DESYNPUF_ID").count()
    assert joined == raw.where("DESYNPUF_ID IS NOT NULL").count()


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_pagerank_computes_its_edges_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(weight):
        computed.add(1)
        return weight

    edges = spark.range(1, 21).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"),
                                      F.udf(seen, "long")("id").alias("weight"))
    got = {r.v: r.score for r in pagerank(edges).collect()}
    assert computed.value == 20
    hub = (0.15 / 21 + 0.85 * 20 * 0.15 / 21) / (1 - 0.85 ** 2)
    assert math.isclose(got[0], hub, rel_tol=1e-9)
    assert all(math.isclose(got[v], 0.15 / 21 + 0.85 * hub * v / 210, rel_tol=1e-9) for v in range(1, 21))


def test_quantiles_within_rank_bound(spark, sf001):
    values = distributions.payment_values(spark, sf001)
    exact = {}
    for r in values.groupBy("claim_type", "year").agg(F.sort_array(F.collect_list("amount")).alias("v")).collect():
        exact[(r.claim_type, r.year)] = r.v
    for r in distributions.approx_payment_quantiles(spark, sf001).collect():
        v = exact[(r.claim_type, r.year)]
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v)


def test_distinct_members_within_two_percent(spark, sf001):
    got = {r.month: r.members for r in distributions.approx_distinct_members_by_month(spark, sf001).collect()}
    parts = []
    for t, c in (("inpatient_claims", "CLM_FROM_DT"), ("outpatient_claims", "CLM_FROM_DT"),
                 ("carrier_claims", "CLM_FROM_DT"), ("drug_events", "SRVC_DT")):
        parts.append(read_table(spark, sf001, t).select("DESYNPUF_ID", F.col(c).alias("d")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    from carelake.functions import month_bucket, parse_packed_date
    exact = {r.m: r.n for r in rows.select(month_bucket(parse_packed_date("d")).alias("m"), "DESYNPUF_ID")
             .where("m IS NOT NULL AND DESYNPUF_ID IS NOT NULL").groupBy("m")
             .agg(F.countDistinct("DESYNPUF_ID").alias("n")).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.02 * n


def test_audit_sample_laws(spark, sf001):
    adm = admission_fact(spark, sf001)
    a = readmission_views.audit_sample(adm, seed=3).collect()
    b = readmission_views.audit_sample(adm, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts = {r.provider_id: r.n for r in adm.groupBy("provider_id").agg(F.count("*").alias("n")).collect()}
    per = {}
    for r in a:
        per.setdefault(r.provider_id, []).append((r.beneficiary_id, r.claim_id))
        assert r.provider_admissions == counts[r.provider_id]
    assert set(per) == set(counts)
    for p, chosen in per.items():
        assert len(chosen) == len(set(chosen)) == min(5, counts[p])


def test_clusters_are_a_fixed_point(spark, sf001):
    clusters = learning.member_utilization_clusters(spark, sf001)
    feats = spark.read.parquet(output_path(spark, "models", "utilization", "features"))
    pdf = feats.join(clusters, "beneficiary_id").toPandas()
    x = pdf[list(learning.UTILIZATION)].to_numpy()
    c = pdf["cluster"].to_numpy()
    assert sorted(set(c)) == [0, 1, 2, 3, 4]
    cents = np.stack([x[c == k].mean(axis=0) for k in range(5)])
    d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    assert np.all(d[np.arange(len(c)), c] <= d.min(axis=1) + 1e-9)


@pytest.mark.parametrize("job,label,bar", [
    ("readmission_risk", "label", 0.60),
    ("high_cost", "high_cost", 0.65),
])
def test_models_beat_the_bar_on_held_out_year(spark, data_root, job, label, bar):
    import os
    d = os.path.join(data_root, "sf0.1")
    if job == "readmission_risk":
        learning.readmission_risk_model(spark, d)
    else:
        learning.high_cost_member_model(spark, d)
    metrics = spark.read.parquet(output_path(spark, "models", job, "metrics")).first()
    assert metrics.converged
    assert metrics.area_under_roc is not None and metrics.area_under_roc >= bar


def test_drift_follows_the_quantiles(spark, sf001):
    q = {(r.claim_type, r.year): r for r in distributions.approx_payment_quantiles(spark, sf001).collect()}
    got = {(r.claim_type, r.year): r for r in distributions.payment_distribution_drift(spark, sf001).collect()}
    expected = {k for k in q if (k[0], k[1] - 1) in q}
    assert set(got) == expected
    for (t, y), r in got.items():
        prev, cur = q[(t, y - 1)], q[(t, y)]
        for field, old, new in (("p50_change_pct", prev.p50, cur.p50), ("p90_change_pct", prev.p90, cur.p90)):
            want = None if old == 0 else 100.0 * (new - old) / old
            assert (getattr(r, field) is None and want is None) or math.isclose(getattr(r, field), want)
        flags = [abs(v) > 20 for v in (r.p50_change_pct, r.p90_change_pct) if v is not None]
        assert r.drifted == any(flags)
