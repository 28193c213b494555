"""Core warehouse jobs against reference SQL on the sample data."""

import pytest

from carelake.plans import checks, marts, readmission_views, reports, staging
from tests.support import assert_matches, duck

CASES = [
    ("stage_beneficiaries", staging.stage_beneficiaries, staging.STAGED_MEMBERS_SQL, False),
    ("stage_inpatient_claims", staging.stage_inpatient_claims, staging.STAGED_INPATIENT_SQL, False),
    ("dim", marts.member_dimension, marts.DIM_BENEFICIARY_SQL, False),
    ("fct_admission", marts.admission_fact, marts.FCT_ADMISSION_SQL, False),
    ("fct_readmission", marts.readmission_fact, marts.FCT_READMISSION_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_core_matches_reference_sql(spark, request, folder, name, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, data_dir), duck(data_dir), sql, ordered=ordered)


def _rate(stays):
    return 100.0 * sum(s.is_30d_readmit for s in stays) / len(stays)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_reports_match_counts_over_single_stays(spark, request, folder):
    """Every report again, counted stay by stay from the readmission facts."""
    data_dir = request.getfixturevalue(folder)
    stays = marts.readmission_fact(spark, data_dir).collect()
    eligible = [s for s in stays if not s.is_transfer_or_overlap]
    gaps = [s.days_to_readmit for s in stays if s.is_30d_readmit]
    head = reports.report_headline(spark, data_dir).first()
    assert tuple(head)[:4] == (len(stays), len(stays) - len(eligible), len(eligible), len(gaps))
    assert tuple(head)[4:] == pytest.approx((_rate(eligible), sum(gaps) / len(gaps)))

    months = {}
    for s in eligible:
        if s.index_admission_date:
            months.setdefault(s.index_admission_date.replace(day=1), []).append(s)
    monthly = reports.report_monthly(spark, data_dir).collect()
    assert [r.month for r in monthly] == sorted(months)
    assert all(r.admissions == len(months[r.month]) and r.readmit_rate_pct == pytest.approx(_rate(months[r.month]))
               for r in monthly)
    against = reports.report_monthly_vs_overall(spark, data_dir).collect()
    assert [r.difference_pct for r in against] == pytest.approx(
        [_rate(months[m]) - _rate(eligible) for m in sorted(months)])

    rolling = {r.month: r for r in readmission_views.rolling_12m_readmission_rate(spark, data_dir).collect()}
    assert rolling.keys() == months.keys()
    for month, row in rolling.items():
        age = {m: (month.year - m.year) * 12 + month.month - m.month for m in months}
        window = [s for m, own in months.items() if 0 <= age[m] < 12 for s in own]
        assert row.admissions_12m == len(window) and row.rate_12m == pytest.approx(_rate(window))

    members = {r.beneficiary_id: r for r in marts.member_dimension(spark, data_dir).collect()}
    known = [(s, members[s.beneficiary_id].asDict()) for s in eligible if s.beneficiary_id in members]
    cohorts = {r.cohort: r for r in reports.report_cohorts(spark, data_dir).collect()}
    assert set(cohorts) == {label for label, _ in reports.COHORTS}
    for label, flag in reports.COHORTS:
        if flag in marts.member_dimension(spark, data_dir).columns:
            own = [s for s, member in known if member[flag]]
            assert cohorts[label].admissions == len(own)
            assert not own or cohorts[label].rate == pytest.approx(_rate(own))


def test_headline_law(spark, sf001):
    row = reports.report_headline(spark, sf001).first()
    assert row.total_admissions == row.transfers + row.eligible
    monthly = reports.report_monthly(spark, sf001).toPandas()
    assert monthly.admissions.sum() == row.eligible
    assert monthly.readmissions.sum() == row.readmissions


def test_readmission_rows_equal_admissions(spark, sf001):
    adm = marts.admission_fact(spark, sf001)
    readm = marts.readmission_fact(spark, sf001)
    assert adm.count() == readm.count()
    assert readm.where("is_30d_readmit AND is_transfer_or_overlap").count() == 0


def test_suite_has_twenty_checks(spark, sf001):
    suite = checks.data_test_suite(spark, sf001)
    assert suite.columns == ["model", "check", "columns", "failures", "passed"]
    assert suite.count() == 20
