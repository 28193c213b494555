"""The whole build: checks gate the snapshots, and a rerun gives the same outputs."""

import os

from pyspark.sql import functions as F

from carelake.plans import warehouse


def _files(folder):
    out = {}
    for name in sorted(os.listdir(folder)):
        if name.endswith(".csv"):
            with open(os.path.join(folder, name)) as f:
                out[name] = f.read()
    return out


def test_failed_check_blocks_snapshots(raw_claims, raw_members, tmp_path):
    out = str(tmp_path / "dirty")
    suite = warehouse.build(raw_members, raw_claims, out)
    assert suite.count() == 20
    assert suite.where(~F.col("passed")).count() == 1
    assert not os.path.exists(os.path.join(out, "snapshots"))


def test_clean_build_publishes_and_reruns_identically(spark, raw_claims, raw_members, tmp_path):
    clean = raw_claims.where(F.col("CLM_ADMSN_DT").isNotNull() & (F.col("CLM_ADMSN_DT") != 20090229))
    out = str(tmp_path / "clean")
    first = sorted(map(tuple, warehouse.build(raw_members, clean, out).collect()))
    assert all(row[-1] for row in first)
    snaps = _files(os.path.join(out, "snapshots"))
    assert set(snaps) == {"headline.csv", "chronic.csv", "monthly.csv"}
    assert snaps["headline.csv"].splitlines()[0] == \
        "TOTAL_ADMISSIONS,TRANSFERS,ELIGIBLE,READMISSIONS,READMIT_RATE_PCT,AVG_DAYS_READMIT"
    # The empty cohort comes first (NULL rate sorts first) and its rate is written empty.
    assert snaps["chronic.csv"].splitlines()[1] == "Stroke/TIA,0.0,"
    marts = {t: spark.read.parquet(os.path.join(out, "marts", t)).collect()
             for t in ("dim_beneficiary", "fct_admission", "fct_readmission_30d")}
    second = sorted(map(tuple, warehouse.build(raw_members, clean, out).collect()))
    assert first == second
    assert _files(os.path.join(out, "snapshots")) == snaps
    for t, rows in marts.items():
        again = spark.read.parquet(os.path.join(out, "marts", t)).collect()
        assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
