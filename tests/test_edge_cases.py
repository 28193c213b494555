"""Hand-made claims and members covering the readmission rules.

All ids, dates and amounts below are made up for the test.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from carelake.plans.conditions import condition_flags_from_claims, incidence
from carelake.plans import checks, marts, reports, staging
from carelake.schemas import FLAG_COLUMNS
from tests.edge_rows import EXPECTED_READMISSIONS


def test_staging_and_admissions(raw_claims):
    stg = staging.stage_inpatient(raw_claims)
    assert stg.count() == 18
    adm = marts.admissions(stg)
    assert adm.count() == 15
    c301 = adm.where("claim_id = 301").first()
    assert str(c301.admission_date) == "2010-06-01"
    assert str(c301.discharge_date) == "2010-06-15"
    assert c301.length_of_stay_days == 9
    assert c301.drg_cd == "100"
    assert c301.primary_dx == "V5789"
    assert c301.total_claim_payment == Decimal("1250.50")
    assert c301.segment_count == 2


def test_readmission_flags(raw_claims):
    readm = marts.readmissions(marts.admissions(staging.stage_inpatient(raw_claims)))
    got = {r.index_claim_id: (r.readmit_claim_id, r.days_to_readmit, r.is_30d_readmit,
                              r.is_transfer_or_overlap) for r in readm.collect()}
    assert got == EXPECTED_READMISSIONS


def test_headline_on_edge_cases(raw_claims):
    readm = marts.readmissions(marts.admissions(staging.stage_inpatient(raw_claims)))
    h = reports.headline(readm).first()
    assert (h.total_admissions, h.transfers, h.eligible, h.readmissions) == (15, 4, 11, 3)
    assert round(h.readmit_rate_pct, 6) == 27.272727
    assert h.avg_days_readmit == 14.0


def test_headline_on_empty_input(raw_claims):
    readm = marts.readmissions(marts.admissions(staging.stage_inpatient(raw_claims.limit(0))))
    h = reports.headline(readm).first()
    assert h.total_admissions == 0
    assert h.transfers is None and h.readmit_rate_pct is None and h.avg_days_readmit is None


def test_member_dimension(raw_members):
    dim = marts.dim_members(staging.stage_members(raw_members))
    got = {r.beneficiary_id: (r.sex, r.age_at_2010, r.chronic_condition_count) for r in dim.collect()}
    assert got == {"A": ("M", 70, 2), "B": ("F", 75, 2), "C": (None, None, 0),
                   "D": ("F", 65, 1), "E": ("M", 50, 2)}
    b = dim.where("beneficiary_id = 'B'").first()
    assert str(b.death_date) == "2009-12-01"


def test_cohorts_and_monthly(raw_claims, raw_members):
    readm = marts.readmissions(marts.admissions(staging.stage_inpatient(raw_claims)))
    dim = marts.dim_members(staging.stage_members(raw_members))
    got = [(r.cohort, r.admissions, None if r.rate is None else round(r.rate, 6))
           for r in reports.cohorts(readm, dim).collect()]
    assert got == [("Stroke/TIA", 0.0, None), ("COPD", 4.0, 50.0), ("Diabetes", 6.0, 50.0),
                   ("CHF", 3.0, 33.333333), ("CKD", 2.0, 0.0), ("Ischemic Heart", 1.0, 0.0)]
    months = [(str(r.month)[:7], r.admissions, r.readmissions)
              for r in reports.monthly(readm).collect()]
    assert months == [("2008-01", 2, 2), ("2008-02", 1, 0), ("2008-03", 1, 0), ("2008-07", 2, 0),
                      ("2008-08", 1, 0), ("2009-03", 2, 1), ("2010-06", 1, 0), ("2010-12", 1, 0)]


def test_check_suite_on_edge_cases(raw_claims, raw_members):
    stg_b = staging.stage_members(raw_members)
    stg_i = staging.stage_inpatient(raw_claims)
    adm = marts.admissions(stg_i)
    suite = checks.run_declared_checks({
        "stg_beneficiaries": stg_b, "stg_inpatient_claims": stg_i,
        "dim_beneficiary": marts.dim_members(stg_b), "fct_admission": adm,
        "fct_readmission_30d": marts.readmissions(adm)})
    failed = suite.where(~F.col("passed")).collect()
    assert suite.count() == 20
    assert [(r.model, r.check, r.columns, r.failures) for r in failed] == [
        ("stg_inpatient_claims", "not_null", "admission_date", 2)]


def test_chronic_flags_keep_years_without_a_condition(spark):
    # Made-up claims: one year with a heart-failure code, one with another code, one with none.
    rows = [("A", 20080105, "428.0"), ("A", 20090105, "V22"), ("B", 20080105, None), (None, 20080105, "4280")]
    claims = spark.createDataFrame(rows, "DESYNPUF_ID string, CLM_FROM_DT int, ICD9_DGNS_CD_1 string")
    found = {(r.beneficiary_id, r.year): (r.chf, r.diabetes)
             for r in condition_flags_from_claims([(claims, 1)]).collect()}
    assert found == {("A", 2008): (True, False), ("A", 2009): (False, False), ("B", 2008): (False, False)}


def test_new_cases_are_counted_without_joining_members(spark, raw_members):
    found = incidence(staging.stage_members(raw_members))
    # The only join is that with the list of years and conditions, so no member row is ever broadcast.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert found.count() == 22
    schema = "beneficiary_id string, calendar_year int, " + ", ".join(f"{f} boolean" for f in FLAG_COLUMNS)
    none, some = [False] * len(FLAG_COLUMNS), [None, True] + [False] * (len(FLAG_COLUMNS) - 2)
    rows = [("a", 2008, *none), ("a", 2009, *some), ("a", 2009, *some), ("a", 2010, *some),
            ("b", 2008, *none), ("b", 2010, *some), (None, 2008, *none), (None, 2009, *some)]
    counts = {(r.calendar_year, r.condition): (r.at_risk, r.new_cases)
              for r in incidence(spark.createDataFrame(rows, schema)).collect()}
    first, second, third = FLAG_COLUMNS[:3]
    assert [counts[2009, f] for f in (first, second, third)] == [(1, 0), (1, 1), (1, 0)]
    assert [counts[2010, f] for f in (first, second, third)] == [(0, 0), (0, 0), (1, 0)]
