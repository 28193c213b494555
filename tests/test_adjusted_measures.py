"""Planned readmissions, plans, risk adjustment and claims-based conditions."""

import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.functions import parse_packed_date
from carelake.plans import adjusted, condition_algorithms, readmission_views, reports
from carelake.plans.marts import admissions, readmissions
from carelake.plans.staging import stage_beneficiaries, stage_inpatient
from carelake.schemas import CONDITION_FLAGS, INPATIENT_RAW_SCHEMA
from carelake.sources.raw import read_table


def _segments(spark, stays):
    """Made-up stays: member, claim, admission, discharge, diagnoses, procedure."""
    rows = []
    for member, claim, start, end, diagnoses, procedure in stays:
        r = dict.fromkeys(f.name for f in INPATIENT_RAW_SCHEMA.fields)
        r.update(DESYNPUF_ID=member, CLM_ID=claim, SEGMENT=1, CLM_ADMSN_DT=start, NCH_BENE_DSCHRG_DT=end,
                 ICD9_PRCDR_CD_1=procedure, PRVDR_NUM="H" + member, CLM_PMT_AMT=Decimal("1.00"))
        r.update({f"ICD9_DGNS_CD_{k}": code for k, code in enumerate(diagnoses, 1)})
        rows.append(tuple(r.values()))
    return stage_inpatient(spark.createDataFrame(rows, INPATIENT_RAW_SCHEMA))


@pytest.mark.parametrize("diagnosis, procedure, planned", [
    ("4280", "55.69", 1), ("v58.11", None, 1), ("4280", "3961", 0), ("7862", "3961", 1), ("7862", "9904", 0),
    ("5569", None, 0), (None, None, 0)])
def test_planned_readmissions(spark, diagnosis, procedure, planned):
    segments = _segments(spark, [("P", 1, 20090101, 20090105, ["4280"], None),
                                 ("P", 2, 20090110, 20090120, [diagnosis], procedure)])
    lists = spark.createDataFrame([("5569", "planned_procedure"), ("V5811", "planned_diagnosis"),
                                   ("3961", "possible_procedure"), ("428.0", "acute_diagnosis")] * 2,
                                  "CODE string, CODE_LIST string")
    out = adjusted.planned_exclusion(readmissions(admissions(segments)), adjusted.planned_claims(segments, lists)).first()
    assert (out.eligible, out.readmissions, out.planned_readmissions, out.unplanned_readmissions) == (
        2, 1, planned, 1 - planned)


def test_only_the_worst_category_of_a_family_counts(spark):
    segments = _segments(spark, [("A", 1, 20090101, 20090105, ["428.0", "4281", "25000", "999"], None),
                                 ("B", 2, 20090101, 20090105, ["4280", "4280"], None),
                                 ("C", 3, 20090101, 20090105, ["999"], None)])
    categories = spark.createDataFrame([("4280", "C1", "F1", 0.2), ("4281", "C2", "F1", 0.5), ("250.00", "C3", "F2", 0.1),
                                        ("4280", "C1", "F1", 0.2)],
                                       "DGNS_CD string, CATEGORY_CD string, FAMILY_CD string, RISK_WEIGHT double")
    risks = {r.beneficiary_id: float(r.risk) for r in adjusted.stay_risks(segments, categories).collect()}
    assert risks == {"A": 0.6, "B": 0.2}


def test_measure_laws(spark, sf001):
    h = reports.report_headline(spark, sf001).first()
    p = adjusted.planned_readmission_exclusion(spark, sf001).first()
    assert p.eligible == h.eligible and p.readmissions == h.readmissions
    assert p.planned_readmissions + p.unplanned_readmissions == p.readmissions
    for job in (adjusted.readmission_by_plan, readmission_views.readmission_by_discharge_weekday):
        rows = job(spark, sf001).collect()
        assert (sum(r.eligible for r in rows), sum(r.readmissions for r in rows)) == (h.eligible, h.readmissions)
    risk = adjusted.risk_adjusted_readmission(spark, sf001).collect()
    assert (sum(r.eligible for r in risk), sum(r.observed for r in risk)) == (h.eligible, h.readmissions)
    assert math.isclose(sum(r.expected for r in risk), h.readmissions, rel_tol=1e-9)


def test_full_measure_expects_what_it_observes(spark, sf001):
    rows = adjusted.full_readmission_measure(spark, sf001).collect()
    enrolled = readmission_views.readmission_continuous_enrollment(spark, sf001).first()
    assert 0 < sum(r.index_stays for r in rows) <= enrolled.enrolled
    assert 0 < sum(r.observed for r in rows) <= enrolled.readmissions
    assert math.isclose(sum(r.expected for r in rows), sum(r.observed for r in rows), rel_tol=1e-9)
    assert {r.age_band for r in rows} <= {label for label, _ in readmission_views.AGE_BANDS[1:]}


def test_condition_algorithms_brute_force(spark, odd_dir, sf0001):
    for folder in (sf0001, odd_dir):
        if os.path.isdir(folder):
            _compare_conditions(spark, folder)


def _plain(code):
    return (code or "").upper().replace(" ", "").replace(".", "")


def _compare_conditions(spark, folder):
    shown = defaultdict(set)
    for r in read_table(spark, folder, "condition_codes").collect():
        shown[r.CODE_KIND, _plain(r.CODE)].add((r.CONDITION, r.LOOKBACK_YEARS))
    claims = defaultdict(set)
    for table, (date, claim_id, kind, columns) in condition_algorithms.CLAIM_SOURCES.items():
        rows = read_table(spark, folder, table).select(
            "DESYNPUF_ID", F.year(parse_packed_date(date)).alias("year"), claim_id, *columns).collect()
        for member, year, claim, *codes in rows:
            for code in codes:
                for condition, years in shown.get((kind, _plain(code)), ()) if year and _plain(code) else ():
                    for y in range(year, year + years):
                        claims[member, y, condition].add((table, year, claim))
    got = condition_algorithms.claims_chronic_condition_algorithms(spark, folder).collect()
    assert len(got) == stage_beneficiaries(spark, folder).select("beneficiary_id", "calendar_year").distinct().count()
    for r in got:
        for raw, flag in CONDITION_FLAGS:
            found = claims[r.beneficiary_id, r.calendar_year, raw]
            assert r[flag] == (len(found) >= 2 or any(t == "inpatient_claims" for t, *_ in found)), (r, flag)
