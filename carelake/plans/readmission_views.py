"""Readmission measure variants and breakdowns built on the marts.

Breakdowns by member attributes join the readmission fact to the member
dimension on the member id (a shuffle join; the dimension grows with the
data, so it is never broadcast by force). Where the breakdown allows, stays
are aggregated before a join so the join moves groups, not stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import completed_years, count_when, parse_packed_date, safe_rate
from carelake.operators.intervals import running_by_block, window_join
from carelake.operators.relational import filter_eligible
from carelake.plans.marts import (
    DIM_BENEFICIARY_SQL,
    FCT_ADMISSION_SQL,
    FCT_READMISSION_SQL,
    admission_fact,
    member_dimension,
    readmissions,
)
from carelake.plans.reports import monthly
from carelake.plans.staging import STAGED_MEMBERS_SQL, packed_date_sql, stage_beneficiaries
from carelake.sources.raw import read_table


def _rate_table(df: DataFrame, keys: list) -> DataFrame:
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("eligible"), count_when(F.col("is_30d_readmit")).alias("readmissions"))
            .select(*keys, F.col("eligible").cast("bigint"), F.col("readmissions").cast("bigint"),
                    safe_rate("readmissions", "eligible").alias("rate")))


def _readm(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return readmissions(admission_fact(spark, data_dir), keep=keep)


# Age bands of the breakdown: label and inclusive lower bound, in order.
AGE_BANDS = (("0-17", 0), ("18-44", 18), ("45-54", 45), ("55-64", 55), ("65-74", 65),
             ("75-84", 75), ("85+", 85))


def age_band(age):
    band = F.when(age.isNull(), "unknown")
    for (label, _), (_, upper) in zip(AGE_BANDS, AGE_BANDS[1:]):
        band = band.when(age < upper, label)
    return band.otherwise(AGE_BANDS[-1][0])


def readmission_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    eligible = filter_eligible(_readm(spark, data_dir))
    dim = member_dimension(spark, data_dir).select("beneficiary_id", "birth_date")
    j = eligible.join(dim, "beneficiary_id")
    age = completed_years("birth_date", "index_admission_date")
    return _rate_table(j.withColumn("age_band", age_band(age)), ["age_band"])


def readmission_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rate_table(filter_eligible(_readm(spark, data_dir, keep=("provider_id",))), ["provider_id"])


def readmission_by_drg(spark: SparkSession, data_dir: str) -> DataFrame:
    eligible = filter_eligible(_readm(spark, data_dir))
    return (eligible.groupBy("index_drg_cd")
            .agg(F.count(F.lit(1)).alias("eligible"), count_when(F.col("is_30d_readmit")).alias("readmissions"),
                 F.avg(F.col("index_length_of_stay").cast("double")).alias("avg_length_of_stay"))
            .select("index_drg_cd", F.col("eligible").cast("bigint"), F.col("readmissions").cast("bigint"),
                    safe_rate("readmissions", "eligible").alias("rate"), "avg_length_of_stay"))


def readmission_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates by (state, sex), by state, and overall, via ``rollup`` with grouping ids.

    Stays are first reduced to per-member counts so the join with the member
    dimension moves one row per member.
    """
    per_member = (filter_eligible(_readm(spark, data_dir)).groupBy("beneficiary_id")
                  .agg(F.count(F.lit(1)).alias("n"), count_when(F.col("is_30d_readmit")).alias("r")))
    dim = member_dimension(spark, data_dir).select("beneficiary_id", "state_cd", "sex")
    j = per_member.join(dim, "beneficiary_id")
    g = (j.rollup("state_cd", "sex")
         .agg(F.sum("n").alias("eligible"), F.sum("r").alias("readmissions"),
              F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "state_sex").when(F.col("gid") == 1, "state").otherwise("all")
    return g.select(level.alias("level"), "state_cd", "sex", F.col("eligible").cast("bigint"),
                    F.col("readmissions").cast("bigint"), safe_rate("readmissions", "eligible").alias("rate"))


def any_within(adm: DataFrame, readm: DataFrame, window_days: int = 30) -> DataFrame:
    """Per admission: whether any other admission of the member starts 1 to
    ``window_days`` days after its discharge, and the smallest such gap.

    Admissions are first reduced to one row per member and admission day (how
    many, and one claim id), so each stay meets at most ``window_days`` day
    rows whatever the member's volume. A day qualifies when it holds two or
    more admissions or one that is not the stay itself.
    """
    left = adm.select("beneficiary_id", "claim_id", "discharge_date")
    right = (adm.groupBy("beneficiary_id", F.col("admission_date").alias("other_admission"))
             .agg(F.count(F.lit(1)).alias("n_on_day"), F.max("claim_id").alias("other_claim")))
    pairs = window_join(left, right, ["beneficiary_id"], "discharge_date", "other_admission", 1, window_days)
    first = (pairs.where((F.col("n_on_day") > 1) | (F.col("other_claim") != F.col("claim_id")))
             .groupBy("beneficiary_id", "claim_id")
             .agg(F.min(F.datediff("other_admission", "discharge_date")).alias("first_readmit_days")))
    base = readm.select("beneficiary_id", F.col("index_claim_id").alias("claim_id"), "is_transfer_or_overlap")
    return base.join(first, ["beneficiary_id", "claim_id"], "left").select(
        "beneficiary_id", F.col("claim_id").alias("index_claim_id"), "is_transfer_or_overlap",
        F.col("first_readmit_days").isNotNull().alias("any_30d_readmit"),
        F.col("first_readmit_days").cast("int"))


def readmission_any_within_30(spark: SparkSession, data_dir: str) -> DataFrame:
    adm = admission_fact(spark, data_dir)
    return any_within(adm, readmissions(adm))


def readmission_censored(spark: SparkSession, data_dir: str, data_end: str = "2010-12-31") -> DataFrame:
    """Headline rate without stays whose 30-day window is cut by death or by the end of the data."""
    eligible = filter_eligible(_readm(spark, data_dir))
    dim = member_dimension(spark, data_dir).select("beneficiary_id", "death_date")
    j = eligible.join(dim, "beneficiary_id", "left")
    window_end = F.date_add("index_discharge_date", 30)
    death = F.coalesce(F.col("death_date") <= window_end, F.lit(False))
    end = ~death & (F.col("index_discharge_date").isNull() | (window_end > F.lit(data_end).cast("date")))
    kept = ~death & ~end
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("eligible"),
        F.count(F.when(death, 1)).cast("bigint").alias("excluded_death"),
        F.count(F.when(end, 1)).cast("bigint").alias("excluded_end"),
        F.count(F.when(kept, 1)).cast("bigint").alias("kept"),
        F.count(F.when(kept & F.col("is_30d_readmit"), 1)).cast("bigint").alias("readmissions"),
    ).select("*", safe_rate("readmissions", "kept").alias("rate"))


def fully_enrolled(member_years: DataFrame) -> DataFrame:
    """``beneficiary_id, year`` with parts A and B in all months and no HMO."""
    return (member_years.where((F.col("part_a_months") == 12) & (F.col("part_b_months") == 12)
                               & (F.col("hmo_months") == 0))
            .select("beneficiary_id", F.col("calendar_year").alias("year")).distinct())


def readmission_continuous_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline rate over stays of members fully enrolled in parts A and B,
    outside HMOs, in the admission year."""
    eligible = filter_eligible(_readm(spark, data_dir)).withColumn("year", F.year("index_admission_date"))
    enrolled = fully_enrolled(stage_beneficiaries(spark, data_dir)).withColumn("_enrolled", F.lit(True))
    j = eligible.join(enrolled, ["beneficiary_id", "year"], "left")
    ok = F.col("_enrolled").isNotNull()
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("eligible"),
        F.count(F.when(ok, 1)).cast("bigint").alias("enrolled"),
        F.count(F.when(ok & F.col("is_30d_readmit"), 1)).cast("bigint").alias("readmissions"),
    ).select("*", safe_rate("readmissions", "enrolled").alias("rate"))


def provider_observed_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed readmissions per hospital against those expected from its DRG mix."""
    eligible = filter_eligible(_readm(spark, data_dir, keep=("provider_id",)))
    cell = (eligible.groupBy("provider_id", "index_drg_cd")
            .agg(F.count(F.lit(1)).alias("n"), count_when(F.col("is_30d_readmit")).alias("r")))
    drg = (cell.groupBy("index_drg_cd").agg(F.sum("n").alias("dn"), F.sum("r").alias("dr"))
           .select(F.col("index_drg_cd").alias("d"), (F.col("dr") / F.col("dn")).alias("base")))
    j = cell.join(drg, cell["index_drg_cd"].eqNullSafe(drg["d"]))
    out = j.groupBy("provider_id").agg(F.sum("n").alias("eligible"), F.sum("r").alias("observed"),
                                       F.sum(F.col("n") * F.col("base")).alias("expected"))
    return out.select("provider_id", F.col("eligible").cast("bigint"), F.col("observed").cast("bigint"),
                      F.col("expected").cast("double"),
                      F.when(F.col("expected") != 0, F.col("observed") / F.col("expected")).alias("oe_ratio"))


def episodes(adm: DataFrame) -> DataFrame:
    """Merge transfers and overlapping stays into care episodes per member.

    Stays are taken in admission order; a stay opens a new episode when it is
    admitted after the greatest end (discharge, or admission when NULL) of
    all earlier stays. Both running steps are computed per admission day
    (``running_by_block``), so a member with a huge history is never held by
    one task.
    """
    staged = adm.withColumn("end", F.coalesce("discharge_date", "admission_date"))
    within = [F.col("discharge_date").asc_nulls_last(), F.col("claim_id").asc()]
    with_prior = running_by_block(staged, ["beneficiary_id"], "admission_date", within,
                                  [("_prior_end", "max", F.col("end"), False)])
    opens = F.when(F.col("_prior_end").isNull() | (F.col("admission_date") > F.col("_prior_end")), 1).otherwise(0)
    numbered = running_by_block(with_prior.withColumn("_opens", opens), ["beneficiary_id"], "admission_date",
                                within, [("episode_no", "sum", F.col("_opens"), True)])
    first = F.struct(F.col("admission_date"), F.col("discharge_date").isNull(), F.col("discharge_date"),
                     F.col("claim_id"))
    return (numbered.groupBy("beneficiary_id", F.col("episode_no").cast("int").alias("episode_no"))
            .agg(F.min_by("claim_id", first).alias("first_claim_id"),
                 F.min("admission_date").alias("admission_date"),
                 F.max("end").alias("discharge_date"),
                 F.count(F.lit(1)).alias("stays"),
                 F.sum("total_claim_payment").cast("decimal(32,2)").alias("total_payment")))


def transfer_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episodes(admission_fact(spark, data_dir))


def episode_measure(eps: DataFrame) -> DataFrame:
    w = Window.partitionBy("beneficiary_id").orderBy("episode_no")
    gap = F.datediff(F.lead("admission_date").over(w), F.col("discharge_date"))
    g = eps.select(gap.alias("gap")).withColumn("readmit", F.coalesce(F.col("gap").between(1, 30), F.lit(False)))
    return g.agg(F.count(F.lit(1)).cast("bigint").alias("episodes"),
                 F.count(F.when(F.col("readmit"), 1)).cast("bigint").alias("readmissions"),
                 F.avg(F.when(F.col("readmit"), F.col("gap"))).cast("double").alias("avg_days"),
                 ).select("episodes", "readmissions", safe_rate("readmissions", "episodes").alias("rate"),
                          "avg_days")


def readmission_on_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return episode_measure(transfer_episodes(spark, data_dir))


def chain_lengths(readm: DataFrame) -> DataFrame:
    """Longest run of back-to-back 30-day readmissions per member.

    A chain ends after a stay that is not followed by a readmission, so a
    stay's chain number is the count of such stays before it (a running sum
    per admission day, see ``running_by_block``).
    """
    within = [F.col("index_discharge_date").asc_nulls_last(), F.col("index_claim_id").asc()]
    breaks = F.when(~F.col("is_30d_readmit"), 1).otherwise(0)
    chained = running_by_block(readm, ["beneficiary_id"], "index_admission_date", within,
                               [("chain", "sum", breaks, False)])
    per_chain = chained.groupBy("beneficiary_id", "chain").agg(F.count(F.lit(1)).alias("len"))
    return per_chain.groupBy("beneficiary_id").agg(
        F.sum("len").cast("bigint").alias("stays"), F.max("len").cast("int").alias("longest_chain"),
        F.count(F.when(F.col("len") >= 2, 1)).cast("int").alias("chains"))


def readmission_chain_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return chain_lengths(_readm(spark, data_dir))


def followups(readm: DataFrame, visits: DataFrame, days: int = 7) -> DataFrame:
    """Per eligible stay with a discharge: visits 1 to ``days`` days after discharge.

    Visits are pre-aggregated to one row per member and day before the range
    join, so a stay meets at most ``days`` rows however many visits a member has.
    """
    stays = filter_eligible(readm).where(F.col("index_discharge_date").isNotNull()).select(
        "beneficiary_id", "index_claim_id", "index_discharge_date", "is_30d_readmit")
    daily = visits.groupBy("beneficiary_id", "visit_date").agg(F.count(F.lit(1)).alias("n_visits"))
    pairs = window_join(stays, daily, ["beneficiary_id"], "index_discharge_date", "visit_date", 1, days)
    found = pairs.groupBy("beneficiary_id", "index_claim_id").agg(
        F.sum("n_visits").alias("visits"),
        F.min(F.datediff("visit_date", "index_discharge_date")).alias("first_followup_days"))
    return stays.join(found, ["beneficiary_id", "index_claim_id"], "left").select(
        "beneficiary_id", "index_claim_id", F.col("visits").isNotNull().alias("followed_up"),
        F.col("first_followup_days").cast("int"),
        F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"), "is_30d_readmit")


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [read_table(spark, data_dir, t).select(
        F.col("DESYNPUF_ID").alias("beneficiary_id"), parse_packed_date("CLM_FROM_DT").alias("visit_date"))
        for t in ("outpatient_claims", "carrier_claims")]
    return parts[0].unionByName(parts[1]).where(F.col("beneficiary_id").isNotNull())


def followup_within_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return followups(_readm(spark, data_dir), _visits(spark, data_dir)).drop("is_30d_readmit")


def readmission_by_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    f = followups(_readm(spark, data_dir), _visits(spark, data_dir))
    return _rate_table(f, ["followed_up"])


def rolling_rates(monthly_df: DataFrame, months: int = 12) -> DataFrame:
    """Trailing ``months``-month sums of the monthly series; absent months count zero.

    Each month's counts are copied to the ``months`` windows that contain it
    and summed per window end, which keeps the work keyed by month.
    """
    spread = monthly_df.select(
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("k"), "month", "admissions", "readmissions",
    ).select(F.add_months("month", F.col("k")).alias("end_month"), "admissions", "readmissions")
    sums = spread.groupBy("end_month").agg(
        F.sum("admissions").alias("admissions_12m"), F.sum("readmissions").alias("readmissions_12m"),
        F.count(F.lit(1)).cast("int").alias("months_present"))
    return (monthly_df.select(F.col("month")).join(sums, F.col("month") == F.col("end_month"))
            .select("month", F.col("admissions_12m").cast("double"), F.col("readmissions_12m").cast("double"),
                    safe_rate("readmissions_12m", "admissions_12m").alias("rate_12m"), "months_present")
            .orderBy("month"))


def rolling_12m_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_rates(monthly(_readm(spark, data_dir)))


def stay_outliers(adm: DataFrame, min_admissions: int = 20) -> DataFrame:
    """Admissions longer than the nearest-rank 99th percentile stay of their DRG.

    The percentile is exact: admissions are first counted per (DRG, stay
    length), a small table, and the cumulative share is taken over that.
    """
    rows = adm.where(F.col("drg_cd").isNotNull() & F.col("length_of_stay_days").isNotNull())
    hist = rows.groupBy("drg_cd", "length_of_stay_days").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("drg_cd").orderBy("length_of_stay_days")
    cum = (hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("n", F.sum("c").over(Window.partitionBy("drg_cd"))))
    p99 = (cum.where((F.col("n") >= min_admissions) & (F.col("cum") * 100 >= F.col("n") * 99))
           .groupBy("drg_cd").agg(F.min("length_of_stay_days").alias("drg_p99"),
                                  F.first("n").alias("drg_admissions")))
    return (rows.join(p99, "drg_cd").where(F.col("length_of_stay_days") > F.col("drg_p99"))
            .select("beneficiary_id", "claim_id", "drg_cd", "length_of_stay_days",
                    F.col("drg_p99").cast("int"), F.col("drg_admissions").cast("bigint")))


def length_of_stay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_outliers(admission_fact(spark, data_dir))


def audit_sample(adm: DataFrame, seed: int = 17, per_group: int = 5) -> DataFrame:
    """Up to ``per_group`` admissions per hospital, each subset equally likely.

    Admissions are ranked by a seeded hash of their key (a random permutation
    that is the same for the same seed and input); the first ``per_group`` are
    kept. Rank-then-filter keeps only ``per_group`` rows per hospital in each
    task before the shuffle.
    """
    keyed = adm.withColumn("_h", F.xxhash64(F.lit(seed), "beneficiary_id", "claim_id"))
    w = Window.partitionBy("provider_id").orderBy("_h", "beneficiary_id", "claim_id")
    chosen = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_group)
    counts = adm.groupBy("provider_id").agg(F.count(F.lit(1)).alias("provider_admissions"))
    j = chosen.join(counts.withColumnRenamed("provider_id", "_p"),
                    chosen["provider_id"].eqNullSafe(F.col("_p")))
    return j.select("provider_id", "beneficiary_id", "claim_id", "total_claim_payment",
                    F.col("provider_admissions").cast("bigint"))


def audit_sample_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_sample(admission_fact(spark, data_dir))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

_ELIGIBLE_SQL = f"SELECT * FROM ({FCT_READMISSION_SQL}) r WHERE NOT is_transfer_or_overlap"


def _rates_sql(key: str, source: str) -> str:
    return (f"SELECT {key}, count(*) AS eligible, count(*) FILTER (WHERE is_30d_readmit) AS readmissions, "
            f"100.0 * count(*) FILTER (WHERE is_30d_readmit) / count(*) AS rate FROM ({source}) s GROUP BY {key}")


_AGE_SQL = f"""
SELECT e.*, CASE WHEN d.birth_date IS NULL THEN NULL
                 ELSE year(e.index_admission_date) - year(d.birth_date)
                      - CASE WHEN month(e.index_admission_date) * 100 + day(e.index_admission_date)
                                  >= month(d.birth_date) * 100 + day(d.birth_date) THEN 0 ELSE 1 END END AS age
FROM ({_ELIGIBLE_SQL}) e JOIN ({DIM_BENEFICIARY_SQL}) d USING (beneficiary_id)
"""

AGE_BAND_SQL = _rates_sql("age_band", f"""
SELECT *, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '0-17' WHEN age < 45 THEN '18-44'
               WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' WHEN age < 75 THEN '65-74'
               WHEN age < 85 THEN '75-84' ELSE '85+' END AS age_band FROM ({_AGE_SQL}) a""")

_WITH_PROVIDER_SQL = f"""
SELECT e.*, a.provider_id FROM ({_ELIGIBLE_SQL}) e
JOIN ({FCT_ADMISSION_SQL}) a ON a.beneficiary_id = e.beneficiary_id AND a.claim_id = e.index_claim_id
"""

BY_PROVIDER_SQL = _rates_sql("provider_id", _WITH_PROVIDER_SQL)

BY_DRG_SQL = f"""
SELECT index_drg_cd, count(*) AS eligible, count(*) FILTER (WHERE is_30d_readmit) AS readmissions,
       100.0 * count(*) FILTER (WHERE is_30d_readmit) / count(*) AS rate,
       avg(CAST(index_length_of_stay AS DOUBLE)) AS avg_length_of_stay
FROM ({_ELIGIBLE_SQL}) e GROUP BY index_drg_cd
"""

ROLLUP_SQL = f"""
SELECT CASE GROUPING(state_cd, sex) WHEN 0 THEN 'state_sex' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state_cd, sex, count(*) AS eligible, count(*) FILTER (WHERE is_30d_readmit) AS readmissions,
       100.0 * count(*) FILTER (WHERE is_30d_readmit) / count(*) AS rate
FROM ({_ELIGIBLE_SQL}) e JOIN ({DIM_BENEFICIARY_SQL}) d USING (beneficiary_id)
GROUP BY ROLLUP (state_cd, sex)
"""

ANY_WITHIN_SQL = f"""
WITH a AS ({FCT_ADMISSION_SQL}),
f AS (SELECT x.beneficiary_id, x.claim_id, min(date_diff('day', x.discharge_date, y.admission_date)) AS g
      FROM a x JOIN a y ON x.beneficiary_id = y.beneficiary_id AND x.claim_id <> y.claim_id
       AND date_diff('day', x.discharge_date, y.admission_date) BETWEEN 1 AND 30
      GROUP BY 1, 2)
SELECT r.beneficiary_id, r.index_claim_id, r.is_transfer_or_overlap, f.g IS NOT NULL AS any_30d_readmit,
       CAST(f.g AS INTEGER) AS first_readmit_days
FROM ({FCT_READMISSION_SQL}) r
LEFT JOIN f ON f.beneficiary_id = r.beneficiary_id AND f.claim_id = r.index_claim_id
"""

CENSORED_SQL = f"""
WITH e AS (SELECT e.*, d.death_date,
                  coalesce(d.death_date <= e.index_discharge_date + 30, false) AS died
           FROM ({_ELIGIBLE_SQL}) e LEFT JOIN ({DIM_BENEFICIARY_SQL}) d USING (beneficiary_id)),
f AS (SELECT *, NOT died AND (index_discharge_date IS NULL OR index_discharge_date + 30 > DATE '2010-12-31')
                AS ended FROM e)
SELECT count(*) AS eligible, count(*) FILTER (WHERE died) AS excluded_death,
       count(*) FILTER (WHERE ended) AS excluded_end,
       count(*) FILTER (WHERE NOT died AND NOT ended) AS kept,
       count(*) FILTER (WHERE NOT died AND NOT ended AND is_30d_readmit) AS readmissions,
       100.0 * count(*) FILTER (WHERE NOT died AND NOT ended AND is_30d_readmit)
         / NULLIF(count(*) FILTER (WHERE NOT died AND NOT ended), 0) AS rate
FROM f
"""

ENROLLMENT_SQL = f"""
WITH q AS (SELECT DISTINCT beneficiary_id, calendar_year FROM ({STAGED_MEMBERS_SQL}) s
           WHERE part_a_months = 12 AND part_b_months = 12 AND hmo_months = 0),
e AS (SELECT e.*, q.beneficiary_id IS NOT NULL AS ok FROM ({_ELIGIBLE_SQL}) e
      LEFT JOIN q ON q.beneficiary_id = e.beneficiary_id AND q.calendar_year = year(e.index_admission_date))
SELECT count(*) AS eligible, count(*) FILTER (WHERE ok) AS enrolled,
       count(*) FILTER (WHERE ok AND is_30d_readmit) AS readmissions,
       100.0 * count(*) FILTER (WHERE ok AND is_30d_readmit) / NULLIF(count(*) FILTER (WHERE ok), 0) AS rate
FROM e
"""

OBSERVED_EXPECTED_SQL = f"""
WITH e AS ({_WITH_PROVIDER_SQL}),
b AS (SELECT index_drg_cd, CAST(count(*) FILTER (WHERE is_30d_readmit) AS DOUBLE) / count(*) AS base
      FROM e GROUP BY index_drg_cd)
SELECT provider_id, count(*) AS eligible, count(*) FILTER (WHERE is_30d_readmit) AS observed,
       sum(b.base) AS expected,
       CASE WHEN sum(b.base) <> 0 THEN count(*) FILTER (WHERE is_30d_readmit) / sum(b.base) END AS oe_ratio
FROM e JOIN b ON e.index_drg_cd IS NOT DISTINCT FROM b.index_drg_cd
GROUP BY provider_id
"""

EPISODES_SQL = f"""
WITH a AS (SELECT *, coalesce(discharge_date, admission_date) AS e,
                  row_number() OVER (PARTITION BY beneficiary_id
                                     ORDER BY admission_date, discharge_date NULLS LAST, claim_id) AS seq
           FROM ({FCT_ADMISSION_SQL}) f),
b AS (SELECT *, max(e) OVER (PARTITION BY beneficiary_id ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM a),
c AS (SELECT *, sum(CASE WHEN pe IS NULL OR admission_date > pe THEN 1 ELSE 0 END)
                  OVER (PARTITION BY beneficiary_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ep FROM b)
SELECT beneficiary_id, CAST(ep AS INTEGER) AS episode_no, arg_min(claim_id, seq) AS first_claim_id,
       arg_min(admission_date, seq) AS admission_date, max(e) AS discharge_date, count(*) AS stays,
       sum(total_claim_payment) AS total_payment
FROM c GROUP BY 1, 2
"""

EPISODE_MEASURE_SQL = f"""
WITH g AS (SELECT date_diff('day', discharge_date,
                            lead(admission_date) OVER (PARTITION BY beneficiary_id ORDER BY episode_no)) AS gap
           FROM ({EPISODES_SQL}) e)
SELECT count(*) AS episodes, count(*) FILTER (WHERE gap BETWEEN 1 AND 30) AS readmissions,
       100.0 * count(*) FILTER (WHERE gap BETWEEN 1 AND 30) / NULLIF(count(*), 0) AS rate,
       avg(gap) FILTER (WHERE gap BETWEEN 1 AND 30) AS avg_days
FROM g
"""

CHAIN_LENGTHS_SQL = f"""
WITH r AS (SELECT *, coalesce(sum(CASE WHEN NOT is_30d_readmit THEN 1 ELSE 0 END) OVER (
                        PARTITION BY beneficiary_id
                        ORDER BY index_admission_date, index_discharge_date NULLS LAST, index_claim_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS chain
           FROM ({FCT_READMISSION_SQL}) f),
c AS (SELECT beneficiary_id, chain, count(*) AS len FROM r GROUP BY 1, 2)
SELECT beneficiary_id, sum(len) AS stays, CAST(max(len) AS INTEGER) AS longest_chain,
       CAST(count(*) FILTER (WHERE len >= 2) AS INTEGER) AS chains
FROM c GROUP BY 1
"""

_VISITS_SQL = f"""
SELECT DESYNPUF_ID AS beneficiary_id, {packed_date_sql('CLM_FROM_DT')} AS visit_date FROM outpatient_claims
UNION ALL SELECT DESYNPUF_ID, {packed_date_sql('CLM_FROM_DT')} FROM carrier_claims
"""

_FOLLOWUPS_SQL = f"""
WITH s AS (SELECT * FROM ({_ELIGIBLE_SQL}) e WHERE index_discharge_date IS NOT NULL),
v AS (SELECT s.beneficiary_id, s.index_claim_id, count(*) AS visits,
             min(date_diff('day', s.index_discharge_date, v.visit_date)) AS first_days
      FROM s JOIN ({_VISITS_SQL}) v ON v.beneficiary_id = s.beneficiary_id
       AND date_diff('day', s.index_discharge_date, v.visit_date) BETWEEN 1 AND 7
      GROUP BY 1, 2)
SELECT s.beneficiary_id, s.index_claim_id, v.visits IS NOT NULL AS followed_up,
       CAST(v.first_days AS INTEGER) AS first_followup_days, coalesce(v.visits, 0) AS visits, s.is_30d_readmit
FROM s LEFT JOIN v ON v.beneficiary_id = s.beneficiary_id AND v.index_claim_id = s.index_claim_id
"""

FOLLOWUP_SQL = f"""
SELECT beneficiary_id, index_claim_id, followed_up, first_followup_days, visits FROM ({_FOLLOWUPS_SQL}) f
"""

BY_FOLLOWUP_SQL = _rates_sql("followed_up", _FOLLOWUPS_SQL)

LOS_OUTLIERS_SQL = f"""
WITH a AS (SELECT * FROM ({FCT_ADMISSION_SQL}) f WHERE drg_cd IS NOT NULL AND length_of_stay_days IS NOT NULL),
r AS (SELECT drg_cd, length_of_stay_days AS los,
             row_number() OVER (PARTITION BY drg_cd ORDER BY length_of_stay_days) AS k,
             count(*) OVER (PARTITION BY drg_cd) AS n FROM a),
p AS (SELECT drg_cd, max(los) FILTER (WHERE k = (99 * n + 99) // 100) AS p99, max(n) AS n
      FROM r GROUP BY drg_cd HAVING max(n) >= 20)
SELECT a.beneficiary_id, a.claim_id, a.drg_cd, a.length_of_stay_days, CAST(p.p99 AS INTEGER) AS drg_p99,
       p.n AS drg_admissions
FROM a JOIN p ON a.drg_cd = p.drg_cd WHERE a.length_of_stay_days > p.p99
"""


# --- further breakdowns -------------------------------------------------------------


def readmission_by_discharge_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate by weekday of discharge, 1 Monday to 7 Sunday; NULL without a discharge date."""
    weekday = (F.weekday("index_discharge_date") + 1).cast("int")
    return _rate_table(filter_eligible(_readm(spark, data_dir)).withColumn("weekday", weekday), ["weekday"])


def readmission_by_admission_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible stays, readmissions, rate and mean days to readmission per year of index admission."""
    eligible = filter_eligible(_readm(spark, data_dir))
    return (eligible.groupBy(F.year("index_admission_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("eligible"), count_when(F.col("is_30d_readmit")).alias("readmissions"),
                 F.avg(F.when(F.col("is_30d_readmit"), F.col("days_to_readmit"))).alias("avg_days_readmit"))
            .select(F.col("year").cast("int"), F.col("eligible").cast("bigint"),
                    F.col("readmissions").cast("bigint"), safe_rate("readmissions", "eligible").alias("rate"),
                    F.col("avg_days_readmit").cast("double"))
            .orderBy("year"))


def provider_readmission_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discharging hospital: all stays, transfers or overlaps, eligible stays, readmissions, rate."""
    readm = _readm(spark, data_dir, keep=("provider_id",))
    transfer = F.col("is_transfer_or_overlap")
    return (readm.groupBy("provider_id")
            .agg(F.count(F.lit(1)).alias("stays"), count_when(transfer).alias("transfers"),
                 count_when(~transfer).alias("eligible"),
                 count_when(F.col("is_30d_readmit")).alias("readmissions"))
            .select("provider_id", *[F.col(c).cast("bigint").alias(c)
                                     for c in ("stays", "transfers", "eligible", "readmissions")],
                    safe_rate("readmissions", "eligible").alias("rate")))


BY_ADMISSION_YEAR_SQL = f"""
SELECT CAST(year(index_admission_date) AS INTEGER) AS year, count(*) AS eligible,
       count(*) FILTER (WHERE is_30d_readmit) AS readmissions,
       100.0 * count(*) FILTER (WHERE is_30d_readmit) / count(*) AS rate,
       avg(days_to_readmit) FILTER (WHERE is_30d_readmit) AS avg_days_readmit
FROM ({_ELIGIBLE_SQL}) e GROUP BY 1 ORDER BY 1
"""

PROVIDER_FUNNEL_SQL = f"""
SELECT a.provider_id, count(*) AS stays, count(*) FILTER (WHERE r.is_transfer_or_overlap) AS transfers,
       count(*) FILTER (WHERE NOT r.is_transfer_or_overlap) AS eligible,
       count(*) FILTER (WHERE r.is_30d_readmit) AS readmissions,
       100.0 * count(*) FILTER (WHERE r.is_30d_readmit) / NULLIF(count(*) FILTER (WHERE NOT r.is_transfer_or_overlap), 0)
         AS rate
FROM ({FCT_READMISSION_SQL}) r
JOIN ({FCT_ADMISSION_SQL}) a ON a.beneficiary_id = r.beneficiary_id AND a.claim_id = r.index_claim_id
GROUP BY a.provider_id
"""
