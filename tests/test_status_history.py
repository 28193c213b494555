"""Status history against the readmission fact computed anew at every instant. Claims are made up for the tests."""

import datetime as dt
import random

import pytest

from carelake.plans.claims import current_segments
from carelake.plans.marts import admissions, readmissions
from carelake.plans.staging import stage_inpatient
from carelake.plans.status_history import STATUS, readmission_status_history, status_history
from carelake.schemas import INPATIENT_RAW_SCHEMA
from carelake.sources.raw import read_table

START = dt.datetime(2010, 1, 1)


def _claims(spark, rows):
    names = INPATIENT_RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], INPATIENT_RAW_SCHEMA)


def _random_rows(rng):
    rows = {}
    for _ in range(260):
        day = dt.date(2009, 1, 1) + dt.timedelta(rng.choice([0, 0, 1, 5, 9, 30, 35, 70]))
        out = day + dt.timedelta(rng.choice([0, 2, 5, 31]))
        row = dict(DESYNPUF_ID=rng.choice(["hot", "hot", "hot", "a", "b", None]), CLM_ID=rng.choice([*range(30), None]),
                   SEGMENT=rng.choice([1, 1, 1, 2]), RECEIVED_TS=START + dt.timedelta(hours=rng.randrange(14)),
                   CLM_ADMSN_DT=rng.choice([int(f"{day:%Y%m%d}")] * 9 + [None]),
                   NCH_BENE_DSCHRG_DT=rng.choice([int(f"{out:%Y%m%d}")] * 9 + [None]))
        rows.setdefault((row["CLM_ID"], row["SEGMENT"], row["RECEIVED_TS"]), row)
    return [*rows.values(), *rng.sample(list(rows.values()), 20)]


def _fact(raw):
    fact = readmissions(admissions(stage_inpatient(current_segments(raw))))
    return {(r.beneficiary_id, r.index_claim_id): tuple(r[c] for c in STATUS) for r in fact.collect()}


def test_periods_give_the_fact_of_every_instant(spark):
    rows = _random_rows(random.Random(4))
    history = status_history(_claims(spark, rows)).collect()
    for hour in range(14):
        now = START + dt.timedelta(hours=hour)
        valid = [r for r in history if r.valid_from <= now and (r.valid_to is None or now < r.valid_to)]
        expected = _fact(_claims(spark, [r for r in rows if r["RECEIVED_TS"] <= now]))
        assert len(valid) == len(expected)
        assert {(r.beneficiary_id, r.index_claim_id): tuple(r[c] for c in STATUS) for r in valid} == expected
    # Periods are as long as can be: the next one has another status or starts later.
    ended = {(r.beneficiary_id, r.index_claim_id, r.valid_to, *(r[c] for c in STATUS)) for r in history}
    assert not any((r.beneficiary_id, r.index_claim_id, r.valid_from, *(r[c] for c in STATUS)) in ended for r in history)


def test_no_claims_have_no_history(spark):
    assert status_history(_claims(spark, [])).collect() == []


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_open_periods_are_the_current_fact(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    history = readmission_status_history(spark, data_dir).where("valid_to is null").collect()
    raw = read_table(spark, data_dir, "inpatient_claims").where("RECEIVED_TS is not null")
    assert {(r.beneficiary_id, r.index_claim_id): tuple(r[c] for c in STATUS) for r in history} == _fact(raw)
