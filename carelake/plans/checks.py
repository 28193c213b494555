"""The twenty declared data checks of the warehouse models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators.quality import Check, evaluate_checks
from carelake.plans.marts import (
    DIM_BENEFICIARY_SQL,
    FCT_ADMISSION_SQL,
    FCT_READMISSION_SQL,
    admissions,
    dim_members,
    readmissions,
)
from carelake.plans.staging import (
    STAGED_INPATIENT_SQL,
    STAGED_MEMBERS_SQL,
    stage_beneficiaries,
    stage_inpatient_claims,
)
from carelake.schemas import MEMBER_YEARS


def declared_checks(years: tuple[int, ...] = MEMBER_YEARS) -> list[Check]:
    """The checks declared on staged relations and marts, in declaration order."""
    return [
        Check("stg_beneficiaries", "not_null", ("beneficiary_id",)),
        Check("stg_beneficiaries", "not_null", ("calendar_year",)),
        Check("stg_beneficiaries", "accepted_values", ("calendar_year",), values=tuple(years)),
        Check("stg_beneficiaries", "accepted_values", ("sex",), values=("M", "F")),
        Check("stg_beneficiaries", "unique_combination", ("beneficiary_id", "calendar_year")),
        Check("stg_inpatient_claims", "not_null", ("claim_id",)),
        Check("stg_inpatient_claims", "not_null", ("beneficiary_id",)),
        Check("stg_inpatient_claims", "not_null", ("admission_date",)),
        Check("stg_inpatient_claims", "unique_combination", ("claim_id", "segment")),
        Check("dim_beneficiary", "unique", ("beneficiary_id",)),
        Check("dim_beneficiary", "not_null", ("beneficiary_id",)),
        Check("dim_beneficiary", "accepted_values", ("sex",), values=("M", "F")),
        Check("fct_admission", "unique", ("claim_id",)),
        Check("fct_admission", "not_null", ("claim_id",)),
        Check("fct_admission", "not_null", ("beneficiary_id",)),
        Check("fct_admission", "not_null", ("admission_date",)),
        Check("fct_readmission_30d", "unique", ("index_claim_id",)),
        Check("fct_readmission_30d", "not_null", ("index_claim_id",)),
        Check("fct_readmission_30d", "not_null", ("is_30d_readmit",)),
        Check("fct_readmission_30d", "accepted_range", ("days_to_readmit",), lo=0),
    ]


def run_declared_checks(tables: dict[str, DataFrame], years: tuple[int, ...] = MEMBER_YEARS) -> DataFrame:
    """Evaluate the declared checks on the five models."""
    return evaluate_checks(tables, declared_checks(years))


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twenty checks on the five relations built from ``data_dir``.

    The relations stay lazy: checks over the same relation share its scan and
    shuffles through exchange reuse, and the fused row-level checks of a
    relation run in one aggregation.
    """
    stg_b = stage_beneficiaries(spark, data_dir)
    stg_i = stage_inpatient_claims(spark, data_dir)
    adm = admissions(stg_i)
    return run_declared_checks({
        "stg_beneficiaries": stg_b,
        "stg_inpatient_claims": stg_i,
        "dim_beneficiary": dim_members(stg_b),
        "fct_admission": adm,
        "fct_readmission_30d": readmissions(adm),
    })


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---


def _check_sql(model: str, source: str, kind: str, cols: tuple[str, ...], values: tuple = ()) -> str:
    label = ",".join(cols)
    if kind == "not_null":
        body = f"SELECT count(*) AS failures FROM ({source}) s WHERE {cols[0]} IS NULL"
    elif kind == "accepted_range":
        body = f"SELECT count(*) AS failures FROM ({source}) s WHERE {cols[0]} < 0"
    elif kind == "unique":
        body = (f"SELECT count(*) AS failures FROM (SELECT {cols[0]} FROM ({source}) s WHERE {cols[0]} IS NOT NULL "
                f"GROUP BY {cols[0]} HAVING count(*) > 1) x")
    elif kind == "unique_combination":
        body = (f"SELECT count(*) AS failures FROM (SELECT {label} FROM ({source}) s GROUP BY {label} "
                f"HAVING count(*) > 1) x")
    else:
        allowed = ", ".join(repr(v) for v in values)
        body = (f"SELECT count(DISTINCT {cols[0]}) AS failures FROM ({source}) s "
                f"WHERE {cols[0]} IS NOT NULL AND {cols[0]} NOT IN ({allowed})")
    return (f"SELECT '{model}' AS model, '{kind}' AS \"check\", '{label}' AS columns, failures, "
            f"failures = 0 AS passed FROM ({body}) b")


_MODEL_SQL = {
    "stg_beneficiaries": STAGED_MEMBERS_SQL,
    "stg_inpatient_claims": STAGED_INPATIENT_SQL,
    "dim_beneficiary": DIM_BENEFICIARY_SQL,
    "fct_admission": FCT_ADMISSION_SQL,
    "fct_readmission_30d": FCT_READMISSION_SQL,
}

DATA_TEST_SUITE_SQL = " UNION ALL ".join(
    _check_sql(c.model, _MODEL_SQL[c.model], c.kind, c.columns, c.values) for c in declared_checks())
