"""Upserts and streaming jobs: restarts, replays and batch order do not change results."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from carelake.functions import month_bucket, parse_packed_date
from carelake.plans.claims import current_segments
from carelake.plans.marts import admissions, readmissions
from carelake.plans.segments import FOLD_AFTER, apply_delivery, merge_batch, read_current, stored_versions
from carelake.plans.staging import stage_inpatient
from carelake.sources.raw import read_table
from carelake.streaming import segments as streams


def same_rows(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_table(spark, sf001, "inpatient_claims").cache()


def _drop_file(df, folder, name):
    tmp = os.path.join(folder, "_tmp_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = glob.glob(os.path.join(tmp, "part-*.parquet"))[0]
    os.rename(part, os.path.join(folder, name))


def test_upsert_order_and_replay_do_not_matter(spark, raw, tmp_path):
    year = F.year("RECEIVED_TS")
    years = sorted(r[0] for r in raw.select(year).distinct().collect())
    expected = current_segments(raw)
    fwd, back = str(tmp_path / "fwd"), str(tmp_path / "back")
    for y in years:
        merge_batch(raw.where(year == y), fwd + "/t", fwd + "/q", f"b{y}")
    for y in reversed(years):
        merge_batch(raw.where(year == y), back + "/t", back + "/q", f"b{y}")
    merge_batch(raw.where(year == years[0]), back + "/t", back + "/q", f"b{years[0]}")
    assert same_rows(read_current(spark, fwd + "/t", raw.columns), expected)
    assert same_rows(read_current(spark, back + "/t", raw.columns), expected)
    nulls = raw.where("CLM_ID IS NULL").count()
    if nulls:
        assert spark.read.parquet(back + "/q").count() == nulls


def test_deliveries_of_one_year_add_up(spark, raw, tmp_path):
    year = raw.where(F.year("RECEIVED_TS") == 2009)
    part = F.pmod(F.xxhash64(*raw.columns), F.lit(3))
    expected = current_segments(year).persist()
    for name, order in (("a", [0, 1, 2, 1]), ("b", [2, 1, 0])):
        for i in order:
            got = apply_delivery(year.where(part == i), f"{tmp_path}/{name}/t", f"{tmp_path}/{name}/q")
        assert same_rows(got, expected)
        assert spark.read.parquet(f"{tmp_path}/{name}/q").count() == year.where("CLM_ID IS NULL").count()


def test_reads_stay_bounded_over_many_batches(spark, raw, tmp_path):
    target, part = f"{tmp_path}/t", F.pmod(F.xxhash64("CLM_ID", "RECEIVED_TS"), F.lit(20))
    rows = raw.where("CLM_ID IS NOT NULL").limit(400).persist()
    for i in [*range(20), 19, 3]:
        merge_batch(rows.where(part == i), target, f"{tmp_path}/q", f"b{i}")
        assert stored_versions(spark, target).select("batch_id").distinct().count() <= FOLD_AFTER + 1
    assert same_rows(read_current(spark, target, raw.columns), current_segments(rows))


def test_streams_survive_restarts(spark, raw, tmp_path):
    src = str(tmp_path / "landing")
    os.makedirs(src)
    year = F.year("RECEIVED_TS")
    years = sorted(r[0] for r in raw.select(year).distinct().collect())
    # Newest receipts arrive first, so late versions land before earlier ones.
    order = list(reversed(years))
    glob_path = streams.source_glob(src)
    outs = {k: str(tmp_path / k) for k in ("ingest", "readm", "months", "alerts")}

    def run_all():
        streams.ingest_segments(streams.segment_stream(spark, glob_path, 1), outs["ingest"])
        streams.refresh_readmissions(streams.segment_stream(spark, glob_path, 1), outs["readm"])
        streams.admissions_by_month(streams.segment_stream(spark, glob_path, 1), outs["months"])
        streams.late_alerts(streams.segment_stream(spark, glob_path, 1), outs["alerts"])

    _drop_file(raw.where(year == order[0]), src, "inpatient_claims_0.parquet")
    run_all()
    for i, y in enumerate(order[1:], start=1):
        _drop_file(raw.where(year == y), src, f"inpatient_claims_{i}.parquet")
    run_all()
    run_all()  # nothing new: a restart with no input changes nothing

    cols = raw.columns
    current = current_segments(raw)
    assert same_rows(read_current(spark, outs["ingest"] + "/table", cols), current)

    expect_readm = readmissions(admissions(stage_inpatient(current)))
    assert same_rows(streams.read_readmissions(spark, outs["readm"]), expect_readm)

    month = month_bucket(parse_packed_date("CLM_ADMSN_DT"))
    expect_months = (raw.where(month.isNotNull()).groupBy(month.alias("admission_month"))
                     .agg(F.count("*").alias("segments"),
                          F.sum("CLM_PMT_AMT").cast("decimal(22,2)").alias("total_payment")))
    got_months = spark.read.parquet(outs["months"] + "/table").select(
        F.col("admission_month").cast("date"), "segments", "total_payment")
    assert same_rows(got_months, expect_months)

    lag = F.datediff(F.to_date(F.col("RECEIVED_TS")), parse_packed_date("CLM_THRU_DT"))
    expect_alerts = raw.select("DESYNPUF_ID", "CLM_ID", "SEGMENT", "RECEIVED_TS", lag.alias("lag_days")) \
        .where("lag_days > 90")
    got_alerts = spark.read.parquet(outs["alerts"] + "/alerts")
    assert same_rows(got_alerts, expect_alerts)


@pytest.mark.parametrize("step", ["merge_batch", "current_segments", "release"])
def test_refresh_replays_after_a_stop_at_any_step(spark, raw, tmp_path, monkeypatch, step):
    src, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(src)
    stay = raw.where("CLM_ID IS NOT NULL AND DESYNPUF_ID IS NOT NULL AND RECEIVED_TS IS NOT NULL").limit(1).cache()
    # Made-up correction: the claim belongs to another member.
    moved = (stay.withColumn("DESYNPUF_ID", F.lit("OTHERMEMBER00000"))
             .withColumn("RECEIVED_TS", F.col("RECEIVED_TS") + F.expr("INTERVAL 1 DAY")))

    def run():
        streams.refresh_readmissions(streams.segment_stream(spark, streams.source_glob(src), 1), out)

    _drop_file(stay, src, "inpatient_claims_0.parquet")
    run()
    _drop_file(moved, src, "inpatient_claims_1.parquet")

    def stop(*args):
        if step == "merge_batch":
            merge_batch(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(streams, step, stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    expected = readmissions(admissions(stage_inpatient(moved)))
    assert same_rows(streams.read_readmissions(spark, out), expected)
