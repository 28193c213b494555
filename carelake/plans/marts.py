"""Marts: the member dimension, the admission fact and the readmission fact.

Shuffle plan. The admission fact groups by (member, claim), with map-side
partial aggregation. The readmission fact finds each stay's next stay per
(member, admission day) and links days through one head row per day, so no
task ever holds a whole member: a member with a huge share of all stays is
spread over as many tasks as it has admission days. For data known to be
free of such members, ``admissions(co_partition=True)`` with
``readmissions(skew_safe=False)`` share a single hash exchange on the member
id instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import (
    age_in_years,
    count_flags,
    flag_overlap,
    flag_readmission,
    gap_days,
)
from carelake.operators.relational import (
    group_collapse,
    latest_per_key,
    next_event,
    next_event_by_block,
)
from carelake.plans.staging import (
    STAGED_INPATIENT_SQL,
    STAGED_MEMBERS_SQL,
    stage_beneficiaries,
    stage_inpatient_claims,
)
from carelake.schemas import FLAG_COLUMNS
from carelake.session import output_path, write_table

DIM_COLUMNS_HEAD = ("beneficiary_id", "birth_date", "death_date")
DIM_COLUMNS_TAIL = (
    "sex", "race_cd", "esrd_ind", "state_cd", "county_cd",
    "part_a_months", "part_b_months", "hmo_months", "part_d_months",
) + FLAG_COLUMNS


def dim_members(member_years: DataFrame, as_of_year: int = 2010) -> DataFrame:
    """Each member's latest summary year, with age at the end of ``as_of_year``
    and the number of true chronic-condition flags."""
    latest = latest_per_key(member_years, ["beneficiary_id"], [F.col("calendar_year").desc()])
    return latest.select(
        *DIM_COLUMNS_HEAD,
        age_in_years("birth_date", as_of_year).alias(f"age_at_{as_of_year}"),
        *DIM_COLUMNS_TAIL,
        count_flags(FLAG_COLUMNS).alias("chronic_condition_count"),
    )


# Per-column collapse of segments into one admission: (output, aggregate, input).
ADMISSION_COLLAPSE = (
    ("admission_date", "min", "admission_date"),
    ("discharge_date", "max", "discharge_date"),
    ("length_of_stay_days", "max", "length_of_stay_days"),
    ("drg_cd", "max", "drg_cd"),
    ("admitting_diagnosis_cd", "max", "admitting_diagnosis_cd"),
    ("provider_id", "max", "provider_id"),
    ("primary_dx", "max", "dx_1"),
    ("total_claim_payment", "sum", "claim_payment_amount"),
    ("segment_count", "count", "*"),
)


def admissions(segments: DataFrame, co_partition: bool = False) -> DataFrame:
    """Collapse dated claim segments to one row per member and claim.

    Each column is collapsed on its own, so one row may mix segments.
    Undated segments are dropped before the collapse and contribute nothing.
    """
    dated = segments.where(F.col("admission_date").isNotNull())
    if co_partition:
        dated = dated.repartition("beneficiary_id")
    return group_collapse(dated, ["beneficiary_id", "claim_id"], ADMISSION_COLLAPSE)


# Order of a member's admissions; same-day ties are broken by discharge (NULL last), then claim id.
def admission_order() -> list:
    return [
        F.col("admission_date").asc(),
        F.col("discharge_date").asc_nulls_last(),
        F.col("claim_id").asc(),
    ]


def readmissions(adm: DataFrame, window_days: int = 30, keep: tuple[str, ...] = (),
                 skew_safe: bool = True) -> DataFrame:
    """Each admission with the member's next admission, the gap and both flags.

    Only the next admission counts: an overlapping next stay makes this stay a
    transfer even if a later admission falls inside the window. ``keep`` names
    extra admission columns to carry along (for reports that need them).

    With ``skew_safe`` the next admission is found per (member, admission day)
    and linked across days through one head row per day, so a member with an
    enormous history is spread over many tasks; without it a single ``lead``
    window per member is used (fewer shuffles, but one task per member).
    """
    targets = {"readmit_admission_date": "admission_date", "readmit_claim_id": "claim_id"}
    if skew_safe:
        nxt = next_event_by_block(adm, ["beneficiary_id"],
                                  [("admission_date", False), ("discharge_date", True), ("claim_id", False)],
                                  targets)
    else:
        nxt = next_event(adm, ["beneficiary_id"], admission_order(), targets)
    return nxt.select(
        "beneficiary_id",
        F.col("claim_id").alias("index_claim_id"),
        F.col("admission_date").alias("index_admission_date"),
        F.col("discharge_date").alias("index_discharge_date"),
        F.col("length_of_stay_days").alias("index_length_of_stay"),
        F.col("drg_cd").alias("index_drg_cd"),
        F.col("primary_dx").alias("index_primary_dx"),
        "readmit_admission_date",
        "readmit_claim_id",
        gap_days("discharge_date", "readmit_admission_date").alias("days_to_readmit"),
        flag_readmission("discharge_date", "readmit_admission_date", 1, window_days)
        .alias("is_30d_readmit"),
        flag_overlap("discharge_date", "readmit_admission_date").alias("is_transfer_or_overlap"),
        *keep,
    )


# --- jobs over a data folder -------------------------------------------------


def member_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return dim_members(stage_beneficiaries(spark, data_dir))


def admission_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return admissions(stage_inpatient_claims(spark, data_dir))


def readmission_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmissions(admission_fact(spark, data_dir))


def build_dim_beneficiary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the member dimension as a table, replacing the previous one."""
    return write_table(member_dimension(spark, data_dir),
                       output_path(spark, "marts", "dim_beneficiary"))


def build_fct_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the admission fact as a table, replacing the previous one."""
    return write_table(admission_fact(spark, data_dir),
                       output_path(spark, "marts", "fct_admission"))


def build_fct_readmission_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readmission fact as a table, replacing the previous one."""
    return write_table(readmission_fact(spark, data_dir),
                       output_path(spark, "marts", "fct_readmission_30d"))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

DIM_BENEFICIARY_SQL = f"""
SELECT beneficiary_id, birth_date, death_date,
       CAST(2010 - year(birth_date) AS INTEGER) AS age_at_2010,
       {", ".join(DIM_COLUMNS_TAIL)},
       CAST({" + ".join(f"CASE WHEN {f} THEN 1 ELSE 0 END" for f in FLAG_COLUMNS)} AS INTEGER)
         AS chronic_condition_count
FROM (SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY calendar_year DESC) AS rn
      FROM ({STAGED_MEMBERS_SQL}) s) t
WHERE rn = 1
"""

FCT_ADMISSION_SQL = f"""
SELECT beneficiary_id, claim_id,
       min(admission_date) AS admission_date, max(discharge_date) AS discharge_date,
       max(length_of_stay_days) AS length_of_stay_days, max(drg_cd) AS drg_cd,
       max(admitting_diagnosis_cd) AS admitting_diagnosis_cd, max(provider_id) AS provider_id,
       max(dx_1) AS primary_dx, sum(claim_payment_amount) AS total_claim_payment,
       count(*) AS segment_count
FROM ({STAGED_INPATIENT_SQL}) s
WHERE admission_date IS NOT NULL
GROUP BY beneficiary_id, claim_id
"""

FCT_READMISSION_SQL = f"""
WITH a AS (
  SELECT *,
         lead(admission_date) OVER w AS nxt_date,
         lead(claim_id) OVER w AS nxt_claim
  FROM ({FCT_ADMISSION_SQL}) f
  WINDOW w AS (PARTITION BY beneficiary_id
               ORDER BY admission_date, discharge_date NULLS LAST, claim_id)
)
SELECT beneficiary_id, claim_id AS index_claim_id, admission_date AS index_admission_date,
       discharge_date AS index_discharge_date, length_of_stay_days AS index_length_of_stay,
       drg_cd AS index_drg_cd, primary_dx AS index_primary_dx,
       nxt_date AS readmit_admission_date, nxt_claim AS readmit_claim_id,
       CASE WHEN nxt_date > discharge_date THEN CAST(date_diff('day', discharge_date, nxt_date) AS INTEGER) END
         AS days_to_readmit,
       coalesce(nxt_date > discharge_date AND date_diff('day', discharge_date, nxt_date) BETWEEN 1 AND 30, false)
         AS is_30d_readmit,
       coalesce(nxt_date <= discharge_date, false) AS is_transfer_or_overlap
FROM a
"""
