"""The whole warehouse build as one rerunnable job.

raw tables -> staged views -> three mart tables -> twenty data checks ->
three CSV snapshots. Each mart is written once (replacing the previous
version) and read back, so the checks and reports scan stored Parquet instead
of recomputing the staging plan. Snapshots are published only when every
check passes; otherwise the previous snapshots stay as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.checks import DATA_TEST_SUITE_SQL, run_declared_checks
from carelake.plans.marts import (
    admissions,
    dim_members,
    member_dimension,
    readmission_fact,
    readmissions,
)
from carelake.plans.reports import COHORTS, cohorts, headline, monthly
from carelake.plans.staging import publish_view, stage_inpatient, stage_members
from carelake.schemas import MEMBER_YEARS
from carelake.session import output_path, write_table
from carelake.sources.raw import member_years, read_table
from carelake.sources.snapshots import write_csv_snapshot

SNAPSHOT_NAMES = ("headline", "chronic", "monthly")


def export_reports(readm: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Write the headline, cohort and monthly reports as ``headline.csv``,
    ``chronic.csv`` and ``monthly.csv`` in ``out_dir``.

    Returns one row per file: name, data rows written and header line.
    """
    spark = readm.sparkSession
    reports = {"headline": headline(readm), "chronic": cohorts(readm, members),
               "monthly": monthly(readm)}
    rows = []
    for name in SNAPSHOT_NAMES:
        report = reports[name]
        header = write_csv_snapshot(report, f"{out_dir.rstrip('/')}/{name}.csv")
        rows.append((name, report.count(), header))
    return spark.createDataFrame(rows, "name string, row_count bigint, header string")


def build(raw_members: dict[int, DataFrame], raw_inpatient: DataFrame, out_dir: str,
          as_of_year: int = 2010) -> DataFrame:
    """Run the whole build into ``out_dir`` and return the check report."""
    years = tuple(sorted(raw_members))
    stg_b = publish_view(stage_members(raw_members), "stg_beneficiaries")
    stg_i = publish_view(stage_inpatient(raw_inpatient), "stg_inpatient_claims")
    dim = write_table(dim_members(stg_b, as_of_year), f"{out_dir}/marts/dim_beneficiary")
    adm = write_table(admissions(stg_i), f"{out_dir}/marts/fct_admission")
    readm = write_table(readmissions(adm), f"{out_dir}/marts/fct_readmission_30d")
    suite = write_table(
        run_declared_checks({
            "stg_beneficiaries": stg_b,
            "stg_inpatient_claims": stg_i,
            "dim_beneficiary": dim,
            "fct_admission": adm,
            "fct_readmission_30d": readm,
        }, years),
        f"{out_dir}/checks",
    )
    if suite.where(~F.col("passed")).limit(1).count() == 0:
        export_reports(readm, dim, f"{out_dir}/snapshots")
    return suite.orderBy("model", "check", "columns")


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return build(member_years(spark, data_dir, MEMBER_YEARS),
                 read_table(spark, data_dir, "inpatient_claims"),
                 output_path(spark, "warehouse"))


def export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and write the three report snapshots unconditionally."""
    out = output_path(spark, "snapshots")
    readm = write_table(readmission_fact(spark, data_dir), output_path(spark, "snapshot_inputs", "readm"))
    dim = write_table(member_dimension(spark, data_dir), output_path(spark, "snapshot_inputs", "dim"))
    return export_reports(readm, dim, out)


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

BUILD_WAREHOUSE_SQL = DATA_TEST_SUITE_SQL
