"""Data-quality audits of the raw claim and member tables.

Each audit is a scan plus at most one aggregation or join; counts are
returned as DataFrames, never gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import month_bucket, npi_is_valid, parse_packed_date, safe_rate
from carelake.plans.staging import packed_date_sql
from carelake.schemas import MEMBER_YEARS, RAW_TABLES
from carelake.sources.raw import read_table


def raw_row_counts(tables: Mapping[str, DataFrame],
                   expected: Mapping[str, int] | None = None) -> DataFrame:
    """Row count of every raw table beside its expected count (NULL when none)."""
    expected = {k.upper(): v for k, v in (expected or {}).items()}
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name.upper()).alias("t"), "row_count",
        F.lit(expected.get(name.upper())).cast("bigint").alias("expected"))
        for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("t")


def raw_row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_row_counts({t: read_table(spark, data_dir, t) for t in RAW_TABLES})


# Date rules of an inpatient segment, checked in this order; the first failure is reported.
def date_order_problems(raw: DataFrame) -> DataFrame:
    adm = parse_packed_date("CLM_ADMSN_DT")
    dis = parse_packed_date("NCH_BENE_DSCHRG_DT")
    frm = parse_packed_date("CLM_FROM_DT")
    thru = parse_packed_date("CLM_THRU_DT")
    problem = (
        F.when(F.col("CLM_ADMSN_DT").isNotNull() & adm.isNull(), "invalid_admission")
        .when(F.col("CLM_ADMSN_DT").isNull(), "missing_admission")
        .when(dis.isNull(), "missing_discharge")
        .when(dis < adm, "discharge_before_admission")
        .when(thru < frm, "thru_before_from")
        .when(F.col("CLM_UTLZTN_DAY_CNT").isNotNull()
              & (F.col("CLM_UTLZTN_DAY_CNT") != F.datediff(dis, adm)), "stay_days_mismatch")
    )
    return (raw.select("CLM_ID", "SEGMENT", "DESYNPUF_ID", "RECEIVED_TS", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def date_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_order_problems(read_table(spark, data_dir, "inpatient_claims"))


def duplicate_segments(raw: DataFrame) -> DataFrame:
    """(claim, segment) keys with two or more rows: exact repeats, conflicting
    versions, or rows of more than one member."""
    keyed = raw.where(F.col("CLM_ID").isNotNull())
    # Group by the full row first (NULL equal to NULL): each group is one
    # distinct version, and copies are pre-counted per task before the shuffle.
    versions = (keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("CLM_ID", "SEGMENT")
                .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("distinct_versions"),
                     F.min("RECEIVED_TS").alias("first_received"),
                     F.max("RECEIVED_TS").alias("last_received")))
    members = (keyed.where(F.col("DESYNPUF_ID").isNotNull())
               .select("CLM_ID", "SEGMENT", "DESYNPUF_ID").distinct()
               .groupBy("CLM_ID", "SEGMENT").agg(F.count(F.lit(1)).alias("members")))
    j = versions.where(F.col("copies") >= 2).join(members, ["CLM_ID", "SEGMENT"], "left")
    kind = (F.when(F.col("distinct_versions") == 1, "exact_repeat")
            .when(F.col("members") > 1, "multi_member").otherwise("conflicting_versions"))
    return j.select("CLM_ID", "SEGMENT", F.col("copies").cast("bigint"),
                    F.col("distinct_versions").cast("bigint"),
                    F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
                    kind.alias("kind"), "first_received", "last_received")


def duplicate_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_segments(read_table(spark, data_dir, "inpatient_claims"))


def shared_claim_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim ids that carry two or more distinct member ids, per claim table."""
    parts = []
    for t in ("inpatient_claims", "outpatient_claims", "carrier_claims"):
        df = read_table(spark, data_dir, t).where(F.col("CLM_ID").isNotNull())
        rows = df.groupBy("CLM_ID").agg(F.count(F.lit(1)).alias("rows"))
        members = (df.where(F.col("DESYNPUF_ID").isNotNull()).select("CLM_ID", "DESYNPUF_ID")
                   .distinct().groupBy("CLM_ID").agg(F.count(F.lit(1)).alias("members"))
                   .where(F.col("members") >= 2))
        parts.append(members.join(rows, "CLM_ID").select(
            F.lit(t).alias("table_name"), "CLM_ID", F.col("members").cast("bigint"),
            F.col("rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    ids = None
    for y in MEMBER_YEARS:
        part = read_table(spark, data_dir, f"beneficiary_{y}").select("DESYNPUF_ID")
        ids = part if ids is None else ids.unionByName(part)
    return ids.where(F.col("DESYNPUF_ID").isNotNull()).distinct()


def _service_tables(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame, str, str]]:
    return [("inpatient_claims", read_table(spark, data_dir, "inpatient_claims"), "CLM_ID", "CLM_FROM_DT"),
            ("outpatient_claims", read_table(spark, data_dir, "outpatient_claims"), "CLM_ID", "CLM_FROM_DT"),
            ("carrier_claims", read_table(spark, data_dir, "carrier_claims"), "CLM_ID", "CLM_FROM_DT"),
            ("drug_events", read_table(spark, data_dir, "drug_events"), "PDE_ID", "SRVC_DT")]


def orphan_claims_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and members of each claim table whose member id is in no member summary.

    The claim side is pre-aggregated to one row per member before the anti
    join, so the join moves members, not claim rows.
    """
    known = _member_ids(spark, data_dir).withColumn("_known", F.lit(True))
    parts = []
    for name, df, _, _ in _service_tables(spark, data_dir):
        per_member = (df.where(F.col("DESYNPUF_ID").isNotNull())
                      .groupBy("DESYNPUF_ID").agg(F.count(F.lit(1)).alias("n")))
        j = per_member.join(known, "DESYNPUF_ID", "left")
        orphan = F.col("_known").isNull()
        parts.append(j.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, 1)).cast("bigint").alias("orphan_members"),
        ).select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def claims_after_death_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim rows and fills dated after the member's earliest valid death date."""
    deaths = None
    for y in MEMBER_YEARS:
        part = read_table(spark, data_dir, f"beneficiary_{y}").select(
            "DESYNPUF_ID", parse_packed_date("BENE_DEATH_DT").alias("d"))
        deaths = part if deaths is None else deaths.unionByName(part)
    deaths = (deaths.where(F.col("d").isNotNull() & F.col("DESYNPUF_ID").isNotNull())
              .groupBy("DESYNPUF_ID").agg(F.min("d").alias("death_date")))
    parts = []
    for name, df, id_col, date_col in _service_tables(spark, data_dir):
        rows = df.select(F.lit(name).alias("table_name"), "DESYNPUF_ID",
                         F.col(id_col).cast("bigint").alias("claim_id"),
                         parse_packed_date(date_col).alias("service_date"))
        j = rows.join(deaths, "DESYNPUF_ID").where(F.col("service_date") > F.col("death_date"))
        parts.append(j.select("table_name", "DESYNPUF_ID", "claim_id", "service_date", "death_date",
                              F.datediff("service_date", "death_date").alias("days_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Physician-number columns per claim table.
NPI_COLUMNS = (
    ("inpatient_claims", ("AT_PHYSN_NPI", "OP_PHYSN_NPI", "OT_PHYSN_NPI")),
    ("outpatient_claims", ("AT_PHYSN_NPI", "OP_PHYSN_NPI")),
    ("carrier_claims", ("PRF_PHYSN_NPI_1", "PRF_PHYSN_NPI_2", "PRF_PHYSN_NPI_3")),
)


def npi_check_digit_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: non-NULL physician numbers, invalid ones, distinct invalid ones."""
    parts = []
    for t, cols in NPI_COLUMNS:
        df = read_table(spark, data_dir, t)
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in cols])).alias("x")
        ).select("x.column_name", "x.v").where(F.col("v").isNotNull())
        flagged = long.select("column_name", "v", (~npi_is_valid("v")).alias("bad"))
        per_value = flagged.groupBy("column_name", "v", "bad").agg(F.count(F.lit(1)).alias("n"))
        agg = per_value.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("non_null"),
            F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).cast("bigint").alias("invalid"),
            F.count(F.when(F.col("bad"), 1)).cast("bigint").alias("distinct_invalid"))
        names = flagged.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        parts.append(names.join(agg, "column_name", "left").select(
            F.lit(t).alias("table_name"), "column_name",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
              for c in ("non_null", "invalid", "distinct_invalid")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DIAGNOSIS_PATTERN = "^([0-9]{3,5}|V[0-9]{2,4}|E[0-9]{3,4})$"
DRG_PATTERN = "^[0-9]{3}$"


def code_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code column: non-NULL values, malformed rows, distinct malformed values, longest value."""
    df = read_table(spark, data_dir, "inpatient_claims")
    cols = ["ADMTNG_ICD9_DGNS_CD"] + [f"ICD9_DGNS_CD_{k}" for k in range(1, 11)] + ["CLM_DRG_CD"]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
        for c in cols])).alias("x")).select("x.*").where(F.col("v").isNotNull())
    bad = F.when(F.col("column_name") == "CLM_DRG_CD", ~F.col("v").rlike(DRG_PATTERN)).otherwise(
        ~F.col("v").rlike(DIAGNOSIS_PATTERN))
    per_value = (long.select("column_name", "v", bad.alias("bad"))
                 .groupBy("column_name", "v", "bad").agg(F.count(F.lit(1)).alias("n")))
    agg = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("non_null"),
        F.coalesce(F.sum(F.when(F.col("bad"), F.col("n"))), F.lit(0)).cast("bigint").alias("malformed"),
        F.count(F.when(F.col("bad"), 1)).cast("bigint").alias("distinct_malformed"),
        F.max(F.length("v")).cast("int").alias("max_length"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(agg, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                         for c in ("non_null", "malformed", "distinct_malformed")],
        F.col("max_length"))


def utc_date(ts: str):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86400 * 1_000_000)).cast("int"))


def late_arrivals(raw: DataFrame, threshold_days: int = 90) -> DataFrame:
    thru = parse_packed_date("CLM_THRU_DT")
    rows = raw.select(thru.alias("thru"), "RECEIVED_TS").where(F.col("thru").isNotNull())
    rec_date = utc_date("RECEIVED_TS")
    lag = F.datediff(rec_date, F.col("thru"))
    return (rows.select(month_bucket(rec_date).alias("received_month"), lag.alias("lag"))
            .groupBy("received_month")
            .agg(F.count(F.lit(1)).alias("received"),
                 F.count(F.when(F.col("lag") > threshold_days, 1)).alias("late"),
                 F.max("lag").cast("int").alias("max_lag_days"))
            .select("received_month", "received", "late",
                    safe_rate("late", "received").alias("late_pct"), "max_lag_days")
            .orderBy("received_month"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, data_dir, "inpatient_claims"))


def freshness(raw: DataFrame, as_of=None, max_age_hours: float = 24.0) -> DataFrame:
    """Latest receipt and service date, age in hours at ``as_of`` (default: the latest receipt)."""
    row = raw.agg(F.max("RECEIVED_TS").alias("latest_received"),
                  F.max(parse_packed_date("CLM_THRU_DT")).alias("latest_service_date"))
    as_of_col = F.col("latest_received") if as_of is None else F.lit(as_of).cast("timestamp")
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("latest_received"))) / F.lit(3600e6)
    return row.select("latest_received", "latest_service_date", age.cast("double").alias("age_hours"),
                      F.coalesce(age <= max_age_hours, F.lit(False)).alias("fresh"))


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return freshness(read_table(spark, data_dir, "inpatient_claims"))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

RAW_ROW_COUNTS_SQL = "SELECT t, row_count, CAST(NULL AS BIGINT) AS expected FROM (" + " UNION ALL ".join(
    f"SELECT '{t.upper()}' AS t, count(*) AS row_count FROM {t}" for t in RAW_TABLES) + ") ORDER BY t"

DATE_ORDER_SQL = f"""
WITH d AS (
  SELECT CLM_ID, SEGMENT, DESYNPUF_ID, RECEIVED_TS, CLM_ADMSN_DT AS a_raw,
         {packed_date_sql('CLM_ADMSN_DT')} AS a, {packed_date_sql('NCH_BENE_DSCHRG_DT')} AS dis,
         {packed_date_sql('CLM_FROM_DT')} AS f, {packed_date_sql('CLM_THRU_DT')} AS th,
         CLM_UTLZTN_DAY_CNT AS days
  FROM inpatient_claims)
SELECT CLM_ID, SEGMENT, DESYNPUF_ID, RECEIVED_TS, problem FROM (
  SELECT *, CASE WHEN a_raw IS NOT NULL AND a IS NULL THEN 'invalid_admission'
                 WHEN a_raw IS NULL THEN 'missing_admission'
                 WHEN dis IS NULL THEN 'missing_discharge'
                 WHEN dis < a THEN 'discharge_before_admission'
                 WHEN th < f THEN 'thru_before_from'
                 WHEN days IS NOT NULL AND days <> date_diff('day', a, dis) THEN 'stay_days_mismatch'
            END AS problem
  FROM d) x
WHERE problem IS NOT NULL
"""

DUPLICATE_SEGMENTS_SQL = """
WITH k AS (SELECT * FROM inpatient_claims WHERE CLM_ID IS NOT NULL),
c AS (SELECT CLM_ID, SEGMENT, count(*) AS copies, count(DISTINCT DESYNPUF_ID) AS members,
             min(RECEIVED_TS) AS first_received, max(RECEIVED_TS) AS last_received
      FROM k GROUP BY CLM_ID, SEGMENT HAVING count(*) >= 2),
v AS (SELECT CLM_ID, SEGMENT, count(*) AS distinct_versions FROM (SELECT DISTINCT * FROM k) x
      GROUP BY CLM_ID, SEGMENT)
SELECT c.CLM_ID, c.SEGMENT, c.copies, v.distinct_versions, c.members,
       CASE WHEN v.distinct_versions = 1 THEN 'exact_repeat' WHEN c.members > 1 THEN 'multi_member'
            ELSE 'conflicting_versions' END AS kind,
       c.first_received, c.last_received
FROM c JOIN v ON c.CLM_ID = v.CLM_ID AND c.SEGMENT IS NOT DISTINCT FROM v.SEGMENT
"""

SHARED_CLAIM_IDS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CLM_ID, count(DISTINCT DESYNPUF_ID) AS members, count(*) AS rows "
    f"FROM {t} WHERE CLM_ID IS NOT NULL GROUP BY CLM_ID HAVING count(DISTINCT DESYNPUF_ID) >= 2"
    for t in ("inpatient_claims", "outpatient_claims", "carrier_claims"))

_KNOWN_IDS_SQL = " UNION ".join(f"SELECT DESYNPUF_ID FROM beneficiary_{y}" for y in MEMBER_YEARS)

ORPHAN_CLAIMS_SQL = f"WITH known AS ({_KNOWN_IDS_SQL}) " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE k.DESYNPUF_ID IS NULL) AS orphan_rows, "
    f"count(DISTINCT c.DESYNPUF_ID) FILTER (WHERE k.DESYNPUF_ID IS NULL) AS orphan_members "
    f"FROM {t} c LEFT JOIN known k ON c.DESYNPUF_ID = k.DESYNPUF_ID WHERE c.DESYNPUF_ID IS NOT NULL"
    for t in ("inpatient_claims", "outpatient_claims", "carrier_claims", "drug_events"))

CLAIMS_AFTER_DEATH_SQL = f"""
WITH deaths AS (
  SELECT DESYNPUF_ID, min(d) AS death_date FROM (
    {" UNION ALL ".join(f"SELECT DESYNPUF_ID, {packed_date_sql('BENE_DEATH_DT')} AS d FROM beneficiary_{y}"
                        for y in MEMBER_YEARS)}) x
  WHERE d IS NOT NULL AND DESYNPUF_ID IS NOT NULL GROUP BY DESYNPUF_ID),
r AS (
  SELECT 'inpatient_claims' AS table_name, DESYNPUF_ID, CAST(CLM_ID AS BIGINT) AS claim_id,
         {packed_date_sql('CLM_FROM_DT')} AS service_date FROM inpatient_claims
  UNION ALL SELECT 'outpatient_claims', DESYNPUF_ID, CLM_ID, {packed_date_sql('CLM_FROM_DT')} FROM outpatient_claims
  UNION ALL SELECT 'carrier_claims', DESYNPUF_ID, CLM_ID, {packed_date_sql('CLM_FROM_DT')} FROM carrier_claims
  UNION ALL SELECT 'drug_events', DESYNPUF_ID, PDE_ID, {packed_date_sql('SRVC_DT')} FROM drug_events)
SELECT r.table_name, r.DESYNPUF_ID, r.claim_id, r.service_date, d.death_date,
       CAST(date_diff('day', d.death_date, r.service_date) AS INTEGER) AS days_after
FROM r JOIN deaths d ON r.DESYNPUF_ID = d.DESYNPUF_ID
WHERE r.service_date > d.death_date
"""


def _luhn_sql(c: str) -> str:
    digits = f"('80840' || {c})"
    terms = []
    for i in range(15):
        d = f"CAST(substr({digits}, {15 - i}, 1) AS INTEGER)"
        terms.append(f"(CASE WHEN 2 * {d} > 9 THEN 2 * {d} - 9 ELSE 2 * {d} END)" if i % 2 else d)
    return (f"(regexp_full_match({c}, '[0-9]{{10}}') AND "
            f"(CASE WHEN regexp_full_match({c}, '[0-9]{{10}}') THEN ({' + '.join(terms)}) % 10 = 0 END))")


NPI_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce({_luhn_sql(c)}, false)) AS invalid, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce({_luhn_sql(c)}, false)) "
    f"AS distinct_invalid FROM {t}"
    for t, cols in NPI_COLUMNS for c in cols)

_CODE_COLUMNS = ["ADMTNG_ICD9_DGNS_CD"] + [f"ICD9_DGNS_CD_{k}" for k in range(1, 11)] + ["CLM_DRG_CD"]

CODE_FORMAT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, "
    f"'{DRG_PATTERN if c == 'CLM_DRG_CD' else DIAGNOSIS_PATTERN}')) AS malformed, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_matches({c}, "
    f"'{DRG_PATTERN if c == 'CLM_DRG_CD' else DIAGNOSIS_PATTERN}')) AS distinct_malformed, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM inpatient_claims"
    for c in _CODE_COLUMNS)

LATE_ARRIVALS_SQL = f"""
SELECT CAST(date_trunc('month', rd) AS DATE) AS received_month, count(*) AS received,
       count(*) FILTER (WHERE lag > 90) AS late,
       100.0 * count(*) FILTER (WHERE lag > 90) / count(*) AS late_pct,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT CAST(timezone('UTC', RECEIVED_TS) AS DATE) AS rd,
             date_diff('day', {packed_date_sql('CLM_THRU_DT')}, CAST(timezone('UTC', RECEIVED_TS) AS DATE)) AS lag
      FROM inpatient_claims WHERE {packed_date_sql('CLM_THRU_DT')} IS NOT NULL) x
GROUP BY 1 ORDER BY 1
"""

FRESHNESS_SQL = f"""
SELECT max(RECEIVED_TS) AS latest_received, max({packed_date_sql('CLM_THRU_DT')}) AS latest_service_date,
       CASE WHEN max(RECEIVED_TS) IS NOT NULL THEN 0.0 END AS age_hours,
       max(RECEIVED_TS) IS NOT NULL AS fresh
FROM inpatient_claims
"""
