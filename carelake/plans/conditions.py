"""Diagnosis codes and chronic conditions: long-form codes, top diagnoses,
condition flags from claims, prevalence, incidence and member history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import count_flags, normalize_code, parse_packed_date, safe_rate
from carelake.plans.staging import STAGED_MEMBERS_SQL, packed_date_sql, stage_beneficiaries
from carelake.schemas import FLAG_COLUMNS, MEMBER_YEAR_KEY
from carelake.sources.raw import read_table

# Diagnosis-code prefixes (ICD-9, normalized) of the six claim-derived condition flags.
CONDITION_PREFIXES = (
    ("chf", ("428",)),
    ("diabetes", ("250",)),
    ("copd", ("491", "492", "496")),
    ("ckd", ("585",)),
    ("ischemic_heart", ("410", "411", "412", "413", "414")),
    ("stroke_tia", ("430", "431", "432", "433", "434", "435", "436", "437", "438")),
)


def diagnosis_codes(raw: DataFrame) -> DataFrame:
    """One row per non-NULL admitting (position 0) or position 1-10 diagnosis code."""
    cells = [F.struct(F.lit(0).alias("position"), F.col("ADMTNG_ICD9_DGNS_CD").alias("code"))] + [
        F.struct(F.lit(k).alias("position"), F.col(f"ICD9_DGNS_CD_{k}").alias("code"))
        for k in range(1, 11)]
    long = raw.select("DESYNPUF_ID", "CLM_ID", "SEGMENT", "RECEIVED_TS",
                      F.explode(F.array(*cells)).alias("c"))
    return (long.select("DESYNPUF_ID", "CLM_ID", "SEGMENT", "RECEIVED_TS", "c.position", "c.code")
            .where(F.col("code").isNotNull())
            .withColumn("code_norm", normalize_code("code")))


def diagnosis_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnosis_codes(read_table(spark, data_dir, "inpatient_claims"))


def top_diagnoses(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalized codes per admission year, counted by claims.

    Rank-then-filter: Catalyst keeps only the top ``k`` per year in each task
    before the final shuffle.
    """
    dated = raw.where(F.col("CLM_ID").isNotNull()).withColumn(
        "year", F.year(parse_packed_date("CLM_ADMSN_DT"))).where(F.col("year").isNotNull())
    codes = dated.select("year", "CLM_ID", F.explode(F.array(
        *[normalize_code(f"ICD9_DGNS_CD_{i}") for i in range(1, 11)])).alias("code"))
    counts = (codes.where(F.col("code").isNotNull()).distinct()
              .groupBy("year", "code").agg(F.count(F.lit(1)).alias("claims")))
    w = Window.partitionBy("year").orderBy(F.col("claims").desc(), F.col("code").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("year").cast("int"), F.col("rank").cast("int"), "code",
                    F.col("claims").cast("bigint")))


def top_diagnoses_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_diagnoses(read_table(spark, data_dir, "inpatient_claims"))


def condition_flags_from_claims(tables: list[tuple[DataFrame, int]]) -> DataFrame:
    """Per member and year: whether any claim code that year starts with a
    condition's prefixes. ``tables`` pairs each claim table with its number
    of diagnosis columns."""
    rows = None
    for df, n in tables:
        part = df.select(F.col("DESYNPUF_ID").alias("beneficiary_id"),
                         F.year(parse_packed_date("CLM_FROM_DT")).alias("year"),
                         F.array(*[normalize_code(f"ICD9_DGNS_CD_{i}") for i in range(1, n + 1)])
                         .alias("codes"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.where(F.col("beneficiary_id").isNotNull() & F.col("year").isNotNull())

    def has(prefixes):
        return F.exists("codes", lambda c: F.coalesce(
            F.substring(c, 1, 3).isin(*prefixes), F.lit(False)))

    flagged = rows.select("beneficiary_id", "year",
                          *[has(p).alias(name) for name, p in CONDITION_PREFIXES])
    return (flagged.groupBy("beneficiary_id", "year")
            .agg(*[F.bool_or(name).alias(name) for name, _ in CONDITION_PREFIXES])
            .select("beneficiary_id", F.col("year").cast("int"),
                    *[name for name, _ in CONDITION_PREFIXES]))


def chronic_flags_from_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return condition_flags_from_claims([
        (read_table(spark, data_dir, "inpatient_claims"), 10),
        (read_table(spark, data_dir, "outpatient_claims"), 6),
        (read_table(spark, data_dir, "carrier_claims"), 4),
    ])


def _per_condition(counts: DataFrame) -> DataFrame:
    """One row per condition from ``counts`` with one struct column per condition flag."""
    others = [c for c in counts.columns if c not in FLAG_COLUMNS]
    return counts.select(*others, F.inline(F.array(*(
        F.struct(F.lit(f).alias("condition"), F.col(f"{f}.*")) for f in FLAG_COLUMNS))))


def prevalence(members: DataFrame) -> DataFrame:
    """Members and members with each condition, per year (repeats once)."""
    counts = members.dropDuplicates(MEMBER_YEAR_KEY).groupBy("calendar_year").agg(
        F.count(F.lit(1)).alias("members"),
        *(F.struct(F.count_if(f).alias("with_condition")).alias(f) for f in FLAG_COLUMNS))
    return _per_condition(counts).select(
        "calendar_year", "condition", "members", "with_condition", safe_rate("with_condition", "members").alias("pct"))


def chronic_prevalence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return prevalence(stage_beneficiaries(spark, data_dir))


def incidence(members: DataFrame, years: tuple[int, ...] = (2009, 2010)) -> DataFrame:
    """New cases per condition between consecutive summary years.

    A member's years meet in a window, not in a join of the member table with
    itself, and are counted before conditions become rows.
    """
    years_of_member = Window.partitionBy("beneficiary_id").orderBy("calendar_year")
    pairs = (members.where(F.col("beneficiary_id").isNotNull()).dropDuplicates(MEMBER_YEAR_KEY)
             .select("calendar_year", *FLAG_COLUMNS,
                     F.lag(F.struct("calendar_year", *FLAG_COLUMNS)).over(years_of_member).alias("prev"))
             .where(F.col("prev.calendar_year") == F.col("calendar_year") - 1))
    counts = _per_condition(pairs.groupBy("calendar_year").agg(*(
        F.struct(F.count_if(~F.col("prev")[f]).alias("at_risk"),
                 F.count_if(~F.col("prev")[f] & F.col(f)).alias("new_cases")).alias(f) for f in FLAG_COLUMNS)))
    grid = members.sparkSession.createDataFrame(
        [(y, c) for y in years for c in FLAG_COLUMNS], "calendar_year int, condition string")
    return grid.join(counts, ["calendar_year", "condition"], "left").select(
        "calendar_year", "condition",
        F.coalesce("at_risk", F.lit(0)).cast("bigint").alias("at_risk"),
        F.coalesce("new_cases", F.lit(0)).cast("bigint").alias("new_cases"),
        safe_rate(F.coalesce("new_cases", F.lit(0)), "at_risk").alias("incidence_pct"))


def condition_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidence(stage_beneficiaries(spark, data_dir))


TRACKED = ("state_cd", "county_cd", "esrd_ind", "sex", "chronic_condition_count")


def attribute_history(members: DataFrame) -> DataFrame:
    """Runs of years with unchanged tracked attributes per member (slowly changing history)."""
    rows = members.dropDuplicates(MEMBER_YEAR_KEY).select(
        "beneficiary_id", "calendar_year", "state_cd", "county_cd", "esrd_ind", "sex",
        count_flags(FLAG_COLUMNS).alias("chronic_condition_count"))
    w = Window.partitionBy("beneficiary_id").orderBy("calendar_year")
    changed = F.lit(False)
    for c in TRACKED:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = (rows.withColumn("prev_year", F.lag("calendar_year").over(w))
              .withColumn("new", F.when(F.col("prev_year").isNull()
                                        | (F.col("calendar_year") != F.col("prev_year") + 1)
                                        | changed, 1).otherwise(0))
              .withColumn("run", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("last_year", F.max("calendar_year").over(Window.partitionBy("beneficiary_id"))))
    return (starts.groupBy("beneficiary_id", "run", *TRACKED)
            .agg(F.min("calendar_year").alias("valid_from_year"),
                 F.max("calendar_year").alias("valid_to_year"),
                 F.max("last_year").alias("last_year"))
            .select("beneficiary_id", F.col("valid_from_year").cast("int"),
                    F.col("valid_to_year").cast("int"), *TRACKED,
                    (F.col("valid_to_year") == F.col("last_year")).alias("is_current")))


def member_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribute_history(stage_beneficiaries(spark, data_dir))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---


def _norm_sql(c: str) -> str:
    return f"NULLIF(replace(replace(upper({c}), ' ', ''), '.', ''), '')"


DIAGNOSIS_LONG_SQL = " UNION ALL ".join(
    f"SELECT DESYNPUF_ID, CLM_ID, SEGMENT, RECEIVED_TS, {pos} AS position, {col} AS code, "
    f"{_norm_sql(col)} AS code_norm FROM inpatient_claims WHERE {col} IS NOT NULL"
    for pos, col in [(0, "ADMTNG_ICD9_DGNS_CD")] + [(k, f"ICD9_DGNS_CD_{k}") for k in range(1, 11)])

TOP_DIAGNOSES_SQL = f"""
WITH c AS (
  SELECT DISTINCT year({packed_date_sql('CLM_ADMSN_DT')}) AS year, CLM_ID, {_norm_sql('code')} AS code
  FROM inpatient_claims
  CROSS JOIN LATERAL (SELECT unnest([{", ".join(f"ICD9_DGNS_CD_{k}" for k in range(1, 11))}]) AS code) u
  WHERE CLM_ID IS NOT NULL AND {packed_date_sql('CLM_ADMSN_DT')} IS NOT NULL),
n AS (SELECT year, code, count(*) AS claims FROM c WHERE code IS NOT NULL GROUP BY 1, 2),
r AS (SELECT CAST(year AS INTEGER) AS year,
             CAST(row_number() OVER (PARTITION BY year ORDER BY claims DESC, code) AS INTEGER) AS rank,
             code, claims FROM n)
SELECT * FROM r WHERE rank <= 20
"""

_CLAIM_CODES_SQL = " UNION ALL ".join(
    f"SELECT DESYNPUF_ID, year({packed_date_sql('CLM_FROM_DT')}) AS year, "
    f"{_norm_sql('unnest([' + ', '.join(f'ICD9_DGNS_CD_{k}' for k in range(1, n + 1)) + '])')} AS code FROM {t}"
    for t, n in (("inpatient_claims", 10), ("outpatient_claims", 6), ("carrier_claims", 4)))

CHRONIC_FLAGS_SQL = f"""
WITH c AS (SELECT DESYNPUF_ID, year, code FROM ({_CLAIM_CODES_SQL}) x
           WHERE DESYNPUF_ID IS NOT NULL AND year IS NOT NULL),
f AS (SELECT DESYNPUF_ID AS beneficiary_id, CAST(year AS INTEGER) AS year,
             {", ".join(f"coalesce(bool_or(substr(code, 1, 3) IN ({', '.join(repr(p) for p in prefixes)})), false) AS {name}"
                        for name, prefixes in CONDITION_PREFIXES)}
      FROM c GROUP BY 1, 2)
SELECT * FROM f
"""

_MEMBER_CONDITIONS_SQL = f"""
SELECT DISTINCT beneficiary_id, calendar_year, condition, flag FROM (SELECT DISTINCT * FROM ({STAGED_MEMBERS_SQL}) s) d
CROSS JOIN LATERAL (SELECT unnest([{", ".join(repr(f) for f in FLAG_COLUMNS)}]) AS condition,
                           unnest([{", ".join(FLAG_COLUMNS)}]) AS flag) u
"""

PREVALENCE_SQL = f"""
SELECT calendar_year, condition, count(DISTINCT beneficiary_id) AS members,
       count(DISTINCT beneficiary_id) FILTER (WHERE flag) AS with_condition,
       100.0 * count(DISTINCT beneficiary_id) FILTER (WHERE flag) / count(DISTINCT beneficiary_id) AS pct
FROM ({_MEMBER_CONDITIONS_SQL}) m GROUP BY 1, 2
"""

INCIDENCE_SQL = f"""
WITH m AS ({_MEMBER_CONDITIONS_SQL}),
grid AS (SELECT y AS calendar_year, c AS condition FROM (SELECT unnest([2009, 2010]) AS y) a
         CROSS JOIN (SELECT unnest([{", ".join(repr(f) for f in FLAG_COLUMNS)}]) AS c) b),
j AS (SELECT cur.calendar_year, cur.condition, cur.flag FROM m cur JOIN m prev
        ON cur.beneficiary_id = prev.beneficiary_id AND cur.condition = prev.condition
       AND prev.calendar_year = cur.calendar_year - 1 AND NOT prev.flag),
c AS (SELECT calendar_year, condition, count(*) AS at_risk, count(*) FILTER (WHERE flag) AS new_cases
      FROM j GROUP BY 1, 2)
SELECT CAST(g.calendar_year AS INTEGER) AS calendar_year, g.condition, coalesce(at_risk, 0) AS at_risk,
       coalesce(new_cases, 0) AS new_cases, 100.0 * new_cases / NULLIF(at_risk, 0) AS incidence_pct
FROM grid g LEFT JOIN c USING (calendar_year, condition)
"""

ATTRIBUTE_HISTORY_SQL = f"""
WITH m AS (SELECT DISTINCT beneficiary_id, calendar_year, state_cd, county_cd, esrd_ind, sex,
                  CAST({" + ".join(f"CASE WHEN {f} THEN 1 ELSE 0 END" for f in FLAG_COLUMNS)} AS INTEGER)
                    AS chronic_condition_count
           FROM ({STAGED_MEMBERS_SQL}) s),
l AS (SELECT *, lag(calendar_year) OVER w AS py,
             lag(state_cd) OVER w AS ps, lag(county_cd) OVER w AS pc, lag(esrd_ind) OVER w AS pe,
             lag(sex) OVER w AS px, lag(chronic_condition_count) OVER w AS pn,
             max(calendar_year) OVER (PARTITION BY beneficiary_id) AS last_year
      FROM m WINDOW w AS (PARTITION BY beneficiary_id ORDER BY calendar_year)),
s AS (SELECT *, sum(CASE WHEN py IS NULL OR calendar_year <> py + 1 OR state_cd IS DISTINCT FROM ps
                          OR county_cd IS DISTINCT FROM pc OR esrd_ind IS DISTINCT FROM pe
                          OR sex IS DISTINCT FROM px OR chronic_condition_count IS DISTINCT FROM pn
                         THEN 1 ELSE 0 END)
                   OVER (PARTITION BY beneficiary_id ORDER BY calendar_year ROWS UNBOUNDED PRECEDING) AS run
      FROM l)
SELECT beneficiary_id, CAST(min(calendar_year) AS INTEGER) AS valid_from_year,
       CAST(max(calendar_year) AS INTEGER) AS valid_to_year, any_value(state_cd) AS state_cd,
       any_value(county_cd) AS county_cd, any_value(esrd_ind) AS esrd_ind, any_value(sex) AS sex,
       any_value(chronic_condition_count) AS chronic_condition_count,
       max(calendar_year) = max(last_year) AS is_current
FROM s GROUP BY beneficiary_id, run
"""
