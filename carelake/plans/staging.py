"""Staging: typed, renamed views over the raw member and inpatient tables.

Staged relations are lazy DataFrames; they are never stored. Catalyst inlines
them into every mart that reads them and prunes the raw columns a mart does
not need down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import decode_values, indicator_flag, parse_packed_date, SEX_CODES
from carelake.operators.relational import filter_required, union_periods
from carelake.schemas import CONDITION_FLAGS, INPATIENT_RENAMES, INPATIENT_TYPES, MEMBER_RENAMES
from carelake.sources.raw import member_years, read_table

_MEMBER_DATES = {"BENE_BIRTH_DT", "BENE_DEATH_DT"}
_INPATIENT_DATES = {"CLM_FROM_DT", "CLM_THRU_DT", "CLM_ADMSN_DT", "NCH_BENE_DSCHRG_DT"}


def stage_members(raw_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Stack the yearly member summaries into typed member-years.

    No filter and no deduplication: every input row gives one output row,
    with ``calendar_year`` taken from the table it came from.
    """
    needed = [raw for raw, _ in MEMBER_RENAMES] + [raw for raw, _ in CONDITION_FLAGS]
    stacked = union_periods({y: df.select(*needed) for y, df in raw_by_year.items()})
    cols = [F.col("DESYNPUF_ID").alias("beneficiary_id"), F.col("calendar_year")]
    for raw, name in MEMBER_RENAMES[1:]:
        if raw in _MEMBER_DATES:
            cols.append(parse_packed_date(raw).alias(name))
        elif raw == "BENE_SEX_IDENT_CD":
            cols.append(decode_values(F.col(raw).cast("string"), SEX_CODES).alias(name))
        elif name.endswith("_months"):
            cols.append(F.col(raw).try_cast("int").alias(name))
        else:
            cols.append(F.col(raw).cast("string").alias(name))
    cols += [indicator_flag(raw).alias(flag) for raw, flag in CONDITION_FLAGS]
    return stacked.select(*cols)


def stage_inpatient(raw: DataFrame) -> DataFrame:
    """Rename and type inpatient claim segments; drop those lacking a member or claim id."""
    kept = filter_required(raw, ["DESYNPUF_ID", "CLM_ID"])
    cols = []
    for src, name in INPATIENT_RENAMES:
        if src in _INPATIENT_DATES:
            cols.append(parse_packed_date(src).alias(name))
        else:
            cols.append(F.col(src).cast(INPATIENT_TYPES.get(src, "string")).alias(name))
    return kept.select(*cols)


def stage_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed member-years from the three yearly member summaries."""
    return stage_members(member_years(spark, data_dir))


def stage_inpatient_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed inpatient claim segments with a member and claim id."""
    return stage_inpatient(read_table(spark, data_dir, "inpatient_claims"))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staged relation by name without storing rows."""
    df.createOrReplaceTempView(name)
    return df


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---


def packed_date_sql(c: str) -> str:
    """SQL text of the packed-date rule: 8 digits forming a real date, else NULL."""
    return (f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{8}}') "
            f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


STAGED_MEMBERS_SQL = f"""
SELECT DESYNPUF_ID AS beneficiary_id,
       CAST(calendar_year AS INTEGER) AS calendar_year,
       {packed_date_sql('BENE_BIRTH_DT')} AS birth_date,
       {packed_date_sql('BENE_DEATH_DT')} AS death_date,
       CASE CAST(BENE_SEX_IDENT_CD AS VARCHAR) WHEN '1' THEN 'M' WHEN '2' THEN 'F' END AS sex,
       BENE_RACE_CD AS race_cd, BENE_ESRD_IND AS esrd_ind, SP_STATE_CODE AS state_cd,
       BENE_COUNTY_CD AS county_cd,
       CAST(BENE_HI_CVRAGE_TOT_MONS AS INTEGER) AS part_a_months,
       CAST(BENE_SMI_CVRAGE_TOT_MONS AS INTEGER) AS part_b_months,
       CAST(BENE_HMO_CVRAGE_TOT_MONS AS INTEGER) AS hmo_months,
       CAST(PLAN_CVRG_MOS_NUM AS INTEGER) AS part_d_months,
       {", ".join(f"coalesce({raw} = 1, false) AS {flag}" for raw, flag in CONDITION_FLAGS)}
FROM (SELECT *, 2008 AS calendar_year FROM beneficiary_2008
      UNION ALL BY NAME SELECT *, 2009 AS calendar_year FROM beneficiary_2009
      UNION ALL BY NAME SELECT *, 2010 AS calendar_year FROM beneficiary_2010)
"""

_DATE_NAMES = {"CLM_FROM_DT", "CLM_THRU_DT", "CLM_ADMSN_DT", "NCH_BENE_DSCHRG_DT"}

STAGED_INPATIENT_SQL = "SELECT " + ",\n       ".join(
    f"{packed_date_sql(src)} AS {name}" if src in _DATE_NAMES
    else f"CAST({src} AS {INPATIENT_TYPES.get(src, 'VARCHAR').replace('bigint', 'BIGINT').replace('int', 'INTEGER')}) AS {name}"
    if src in INPATIENT_TYPES else f"{src} AS {name}"
    for src, name in INPATIENT_RENAMES
) + "\nFROM inpatient_claims WHERE DESYNPUF_ID IS NOT NULL AND CLM_ID IS NOT NULL"
