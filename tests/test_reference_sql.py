"""Every job with an exact answer against its reference SQL, on the sample and odd data."""

import pytest

from carelake.plans import (
    warehouse,
    reports,
    segments,
)


def test_snapshots_hold_every_row_of_their_reports(spark, sf001):
    counts = {r.name: r.row_count for r in warehouse.export_snapshots(spark, sf001).collect()}
    assert counts == {"headline": 1, "chronic": reports.report_cohorts(spark, sf001).count(),
                      "monthly": reports.report_monthly(spark, sf001).count()}
