"""Paid amounts per member and year, and the reports built on them.

All four claim tables are stacked into one narrow (member, year, type, paid)
relation and aggregated once, so the cost cube costs a single shuffle with
map-side partial sums, however the rows are spread over members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import safe_rate, safe_ratio
from carelake.plans.claims import CURRENT_SEGMENTS_SQL, service_rows
from carelake.plans.marts import (
    DIM_BENEFICIARY_SQL,
    FCT_ADMISSION_SQL,
    admission_fact,
    member_dimension,
)
from carelake.plans.staging import STAGED_MEMBERS_SQL, packed_date_sql, stage_beneficiaries
from carelake.schemas import MEMBER_YEAR_KEY, MEMBER_YEARS
from carelake.sources.raw import read_table

MONEY = "decimal(22,2)"
COST_TYPES = (("inpatient", "inpatient_paid"), ("outpatient", "outpatient_paid"),
              ("carrier", "carrier_paid"), ("drug", "drug_cost"))


def member_year_costs_from(rows: dict[str, DataFrame]) -> DataFrame:
    """Sum paid amounts per member, year and claim type (0 when a type has no rows)."""
    stacked = None
    for kind, df in rows.items():
        part = df.select("beneficiary_id", F.year("service_date").alias("year"),
                         F.lit(kind).alias("kind"), F.col("paid").cast(MONEY).alias("paid"))
        stacked = part if stacked is None else stacked.unionByName(part)
    aggs = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("paid"))), F.lit(0))
            .cast(MONEY).alias(name) for kind, name in COST_TYPES]
    out = stacked.groupBy("beneficiary_id", "year").agg(*aggs)
    total = sum((F.col(name) for _, name in COST_TYPES[1:]), F.col(COST_TYPES[0][1]))
    return out.withColumn("total_paid", total.cast(MONEY))


def member_year_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return member_year_costs_from(service_rows(spark, data_dir))


def pmpm_cost_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-member-per-month paid amounts by year, using part A months as exposure."""
    members = stage_beneficiaries(spark, data_dir).dropDuplicates(MEMBER_YEAR_KEY)
    exposure = members.groupBy(F.col("calendar_year").alias("year")).agg(
        F.sum("part_a_months").cast("bigint").alias("member_months"))
    costs = member_year_costs(spark, data_dir).groupBy("year").agg(
        F.sum("total_paid").cast(MONEY).alias("total_paid"),
        F.sum("inpatient_paid").cast(MONEY).alias("inpatient_paid"))
    j = exposure.join(costs, "year", "left")
    return j.select(
        "year", F.coalesce("member_months", F.lit(0)).cast("bigint").alias("member_months"),
        F.coalesce("total_paid", F.lit(0)).cast(MONEY).alias("total_paid"),
        safe_ratio(F.coalesce("total_paid", F.lit(0)), "member_months").alias("pmpm"),
        safe_ratio(F.coalesce("inpatient_paid", F.lit(0)), "member_months").alias("inpatient_pmpm"),
    ).orderBy("year")


def member_utilization_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays, outpatient claims, physician claims and drug fills per member."""
    ids = (
        admission_fact(spark, data_dir).select("beneficiary_id", F.lit("ip").alias("k"),
                                               F.col("claim_id").alias("id"))
        .unionByName(read_table(spark, data_dir, "outpatient_claims").select(
            F.col("DESYNPUF_ID").alias("beneficiary_id"), F.lit("op").alias("k"), F.col("CLM_ID").alias("id")))
        .unionByName(read_table(spark, data_dir, "carrier_claims").select(
            F.col("DESYNPUF_ID").alias("beneficiary_id"), F.lit("car").alias("k"), F.col("CLM_ID").alias("id")))
        .unionByName(read_table(spark, data_dir, "drug_events").select(
            F.col("DESYNPUF_ID").alias("beneficiary_id"), F.lit("rx").alias("k"), F.col("PDE_ID").alias("id")))
    )
    # Admissions are already one row per (member, claim); a claim id shared by
    # two members stays two stays, so those rows keep their own count.
    counts = (ids.where(F.col("beneficiary_id").isNotNull() & F.col("id").isNotNull())
              .groupBy("beneficiary_id", "k", "id").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("beneficiary_id").agg(
                  *[F.count(F.when(F.col("k") == k, 1)).alias(name) for k, name in
                    (("ip", "inpatient_stays"), ("op", "outpatient_claims"),
                     ("car", "carrier_claims"), ("rx", "drug_fills"))]))
    dim = member_dimension(spark, data_dir).select("beneficiary_id")
    return dim.join(counts, "beneficiary_id", "left").select(
        "beneficiary_id",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("inpatient_stays", "outpatient_claims", "carrier_claims", "drug_fills")])


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported yearly reimbursement totals beside the amounts computed from claims."""
    reported = None
    for y in MEMBER_YEARS:
        part = read_table(spark, data_dir, f"beneficiary_{y}").select(
            F.col("DESYNPUF_ID").alias("beneficiary_id"), F.lit(y).alias("year"),
            F.col("MEDREIMB_IP").cast("decimal(12,2)").alias("reported_ip"),
            F.col("MEDREIMB_OP").cast("decimal(12,2)").alias("reported_op"),
            F.col("MEDREIMB_CAR").cast("decimal(12,2)").alias("reported_car")).distinct()
        reported = part if reported is None else reported.unionByName(part)
    costs = member_year_costs(spark, data_dir)
    j = reported.join(costs, ["beneficiary_id", "year"], "left")
    comp = {"computed_ip": "inpatient_paid", "computed_op": "outpatient_paid",
            "computed_car": "carrier_paid"}
    out = j.select("beneficiary_id", "year", "reported_ip", "reported_op", "reported_car",
                   *[F.coalesce(F.col(src), F.lit(0)).cast(MONEY).alias(dst) for dst, src in comp.items()])
    diff = (F.abs(F.col("reported_ip") - F.col("computed_ip"))
            + F.abs(F.col("reported_op") - F.col("computed_op"))
            + F.abs(F.col("reported_car") - F.col("computed_car")))
    return out.withColumn("abs_diff_total", diff.cast(MONEY))


def top_cost_members(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` members with the highest total paid amount in each year.

    Rank-then-filter lets Catalyst keep only the top ``k`` per year in every
    map task before the shuffle, so a year's sort never sees all members.
    """
    costs = member_year_costs(spark, data_dir)
    totals = costs.groupBy("year").agg(F.sum("total_paid").alias("year_total"))
    w = Window.partitionBy("year").orderBy(F.col("total_paid").desc(), F.col("beneficiary_id").asc())
    top = costs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return (top.join(totals, "year")
            .select("year", F.col("rank").cast("int"), "beneficiary_id", "total_paid",
                    safe_rate("total_paid", "year_total").alias("share_pct"))
            .orderBy("year", "rank"))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

_SERVICE_ROWS_SQL = f"""
SELECT DESYNPUF_ID AS beneficiary_id, {packed_date_sql('CLM_FROM_DT')} AS sd, 'inpatient' AS kind,
       CLM_PMT_AMT AS paid FROM ({CURRENT_SEGMENTS_SQL}) ip
UNION ALL SELECT DESYNPUF_ID, {packed_date_sql('CLM_FROM_DT')}, 'outpatient', CLM_PMT_AMT
  FROM (SELECT DISTINCT * FROM outpatient_claims) op
UNION ALL SELECT DESYNPUF_ID, {packed_date_sql('CLM_FROM_DT')}, 'carrier',
       coalesce(LINE_NCH_PMT_AMT_1, 0) + coalesce(LINE_NCH_PMT_AMT_2, 0) + coalesce(LINE_NCH_PMT_AMT_3, 0)
  FROM (SELECT DISTINCT * FROM carrier_claims) car
UNION ALL SELECT DESYNPUF_ID, {packed_date_sql('SRVC_DT')}, 'drug', TOT_RX_CST_AMT
  FROM (SELECT DISTINCT * FROM drug_events) rx
"""

MEMBER_YEAR_COSTS_SQL = f"""
SELECT beneficiary_id, CAST(year(sd) AS INTEGER) AS year,
       coalesce(sum(paid) FILTER (WHERE kind = 'inpatient'), 0) AS inpatient_paid,
       coalesce(sum(paid) FILTER (WHERE kind = 'outpatient'), 0) AS outpatient_paid,
       coalesce(sum(paid) FILTER (WHERE kind = 'carrier'), 0) AS carrier_paid,
       coalesce(sum(paid) FILTER (WHERE kind = 'drug'), 0) AS drug_cost,
       coalesce(sum(paid), 0) AS total_paid
FROM ({_SERVICE_ROWS_SQL}) r
WHERE beneficiary_id IS NOT NULL AND sd IS NOT NULL
GROUP BY 1, 2
"""

PMPM_SQL = f"""
WITH m AS (SELECT calendar_year AS year, CAST(sum(part_a_months) AS BIGINT) AS member_months
           FROM (SELECT DISTINCT * FROM ({STAGED_MEMBERS_SQL}) s) d GROUP BY 1),
c AS (SELECT year, sum(total_paid) AS total_paid, sum(inpatient_paid) AS inpatient_paid
      FROM ({MEMBER_YEAR_COSTS_SQL}) y GROUP BY 1)
SELECT m.year, coalesce(m.member_months, 0) AS member_months, coalesce(c.total_paid, 0) AS total_paid,
       CAST(coalesce(c.total_paid, 0) AS DOUBLE) / NULLIF(m.member_months, 0) AS pmpm,
       CAST(coalesce(c.inpatient_paid, 0) AS DOUBLE) / NULLIF(m.member_months, 0) AS inpatient_pmpm
FROM m LEFT JOIN c ON m.year = c.year ORDER BY m.year
"""

UTILIZATION_PROFILE_SQL = f"""
WITH d AS ({DIM_BENEFICIARY_SQL}),
ip AS (SELECT beneficiary_id, count(*) AS n FROM ({FCT_ADMISSION_SQL}) a GROUP BY 1),
op AS (SELECT DESYNPUF_ID AS beneficiary_id, count(DISTINCT CLM_ID) AS n FROM outpatient_claims GROUP BY 1),
car AS (SELECT DESYNPUF_ID AS beneficiary_id, count(DISTINCT CLM_ID) AS n FROM carrier_claims GROUP BY 1),
rx AS (SELECT DESYNPUF_ID AS beneficiary_id, count(DISTINCT PDE_ID) AS n FROM drug_events GROUP BY 1)
SELECT d.beneficiary_id, coalesce(ip.n, 0) AS inpatient_stays, coalesce(op.n, 0) AS outpatient_claims,
       coalesce(car.n, 0) AS carrier_claims, coalesce(rx.n, 0) AS drug_fills
FROM d LEFT JOIN ip USING (beneficiary_id) LEFT JOIN op USING (beneficiary_id)
       LEFT JOIN car USING (beneficiary_id) LEFT JOIN rx USING (beneficiary_id)
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH rep AS ({" UNION ALL ".join(
    f"SELECT DISTINCT DESYNPUF_ID AS beneficiary_id, {y} AS year, MEDREIMB_IP AS reported_ip, "
    f"MEDREIMB_OP AS reported_op, MEDREIMB_CAR AS reported_car FROM beneficiary_{y}" for y in MEMBER_YEARS)}),
c AS ({MEMBER_YEAR_COSTS_SQL})
SELECT rep.beneficiary_id, rep.year, reported_ip, reported_op, reported_car,
       coalesce(c.inpatient_paid, 0) AS computed_ip, coalesce(c.outpatient_paid, 0) AS computed_op,
       coalesce(c.carrier_paid, 0) AS computed_car,
       abs(reported_ip - coalesce(c.inpatient_paid, 0)) + abs(reported_op - coalesce(c.outpatient_paid, 0))
         + abs(reported_car - coalesce(c.carrier_paid, 0)) AS abs_diff_total
FROM rep LEFT JOIN c ON rep.beneficiary_id = c.beneficiary_id AND rep.year = c.year
"""

TOP_COST_MEMBERS_SQL = f"""
WITH c AS ({MEMBER_YEAR_COSTS_SQL}),
r AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_paid DESC, beneficiary_id) AS INTEGER)
             AS rank, beneficiary_id, total_paid,
             CAST(total_paid AS DOUBLE) * 100.0 / NULLIF(sum(total_paid) OVER (PARTITION BY year), 0) AS share_pct
      FROM c)
SELECT * FROM r WHERE rank <= 100 ORDER BY year, rank
"""
