"""Prescription fills: cost per product, therapy episodes and adherence.

Episodes and coverage are computed per (member, product) over fill
intervals: carry the running greatest end date and cut where a gap appears.
Running values are taken per fill day and joined with the totals of earlier
days (``running_by_block``), so one member-product with a huge number of
fills is never held by one task, and no day-by-day explosion of supplies is
needed, so an unusual days' supply cannot blow up the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import parse_packed_date, safe_rate
from carelake.operators.intervals import running_by_block
from carelake.plans.staging import packed_date_sql
from carelake.sources.raw import unique_rows

KEY = ("DESYNPUF_ID", "PROD_SRVC_ID")


def clean_fills(raw: DataFrame) -> DataFrame:
    """Member and product present, valid service date (``raw`` holds each fill once)."""
    return (raw
            .where(F.col("DESYNPUF_ID").isNotNull() & F.col("PROD_SRVC_ID").isNotNull())
            .withColumn("srvc_date", parse_packed_date("SRVC_DT"))
            .where(F.col("srvc_date").isNotNull()))


def drug_cost_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fills, members, total cost and patient share per product and year."""
    fills = (unique_rows(spark, data_dir, "drug_events")
             .withColumn("d", parse_packed_date("SRVC_DT")).where(F.col("d").isNotNull()))
    return (fills.groupBy("PROD_SRVC_ID", F.year("d").alias("year"))
            .agg(F.count(F.lit(1)).alias("fills"),
                 F.countDistinct("DESYNPUF_ID").alias("members"),
                 F.sum("TOT_RX_CST_AMT").cast("decimal(22,2)").alias("total_cost"),
                 F.sum("PTNT_PAY_AMT").cast("decimal(22,2)").alias("patient_paid"))
            .select("PROD_SRVC_ID", F.col("year").cast("int"), F.col("fills").cast("bigint"),
                    F.col("members").cast("bigint"), "total_cost", "patient_paid",
                    safe_rate("patient_paid", "total_cost").alias("patient_share_pct")))


def therapy_episodes(fills: DataFrame, grace_days: int = 30) -> DataFrame:
    """Continuous therapy episodes per member and product.

    A fill ends on service date + max(supply, 1) - 1 (NULL supply counts 1).
    Fills are taken by date, ties by fill id; a fill opens a new episode when
    it starts more than ``grace_days`` after the greatest end seen so far.
    """
    ends = fills.withColumn(
        "end_date", F.date_add("srvc_date", F.greatest(F.coalesce("DAYS_SUPLY_NUM", F.lit(1)), F.lit(1)) - 1))
    within = [F.col("PDE_ID")]
    with_prior = running_by_block(ends, list(KEY), "srvc_date", within,
                                  [("prev_end", "max", F.col("end_date"), False)])
    starts = F.when(F.col("prev_end").isNull() | (F.datediff("srvc_date", "prev_end") > grace_days), 1).otherwise(0)
    numbered = running_by_block(with_prior.withColumn("starts", starts), list(KEY), "srvc_date", within,
                                [("episode_no", "sum", F.col("starts"), True)])
    return (numbered.groupBy(*KEY, F.col("episode_no").cast("int").alias("episode_no"))
            .agg(F.min("srvc_date").alias("start_date"), F.max("end_date").alias("end_date"),
                 F.count(F.lit(1)).alias("fills")))


def drug_therapy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy_episodes(clean_fills(unique_rows(spark, data_dir, "drug_events")))


def covered_intervals(fills: DataFrame) -> DataFrame:
    """Union of the days covered by fills, as disjoint [start, end] intervals per key.

    Fills with a NULL or non-positive supply cover no day.
    """
    iv = (fills.where(F.col("DAYS_SUPLY_NUM") >= 1)
          .select(*KEY, F.col("srvc_date").alias("s"),
                  F.date_add("srvc_date", F.col("DAYS_SUPLY_NUM") - 1).alias("e")))
    with_prior = running_by_block(iv, list(KEY), "s", [F.col("e")], [("prev_end", "max", F.col("e"), False)])
    new = F.when(F.col("prev_end").isNull() | (F.datediff("s", "prev_end") > 1), 1).otherwise(0)
    islands = running_by_block(with_prior.withColumn("new", new), list(KEY), "s", [F.col("e")],
                               [("island", "sum", F.col("new"), True)])
    return islands.groupBy(*KEY, "island").agg(F.min("s").alias("s"), F.max("e").alias("e"))


def adherence_pdc(fills: DataFrame) -> DataFrame:
    """Proportion of days covered per member, product and year (two or more fills that year)."""
    periods = (fills.groupBy(*KEY, F.year("srvc_date").alias("year"))
               .agg(F.count(F.lit(1)).alias("fills"), F.min("srvc_date").alias("p_start"))
               .where(F.col("fills") >= 2)
               .withColumn("p_end", F.make_date(F.col("year"), F.lit(12), F.lit(31))))
    cover = covered_intervals(fills)
    overlap = (periods.join(cover, list(KEY))
               .select(*KEY, "year",
                       (F.datediff(F.least("e", "p_end"), F.greatest("s", "p_start")) + 1).alias("days"))
               .where(F.col("days") > 0)
               .groupBy(*KEY, "year").agg(F.sum("days").alias("covered_days")))
    out = periods.join(overlap, [*KEY, "year"], "left")
    period_days = F.datediff("p_end", "p_start") + 1
    return out.select(*KEY, F.col("year").cast("int"), F.col("fills").cast("bigint"),
                      period_days.cast("int").alias("period_days"),
                      F.coalesce("covered_days", F.lit(0)).cast("int").alias("covered_days"),
                      (F.coalesce("covered_days", F.lit(0)) / period_days).cast("double").alias("pdc"))


def drug_adherence_pdc(spark: SparkSession, data_dir: str) -> DataFrame:
    return adherence_pdc(clean_fills(unique_rows(spark, data_dir, "drug_events")))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

DRUG_COST_SQL = f"""
SELECT PROD_SRVC_ID, CAST(year(d) AS INTEGER) AS year, count(*) AS fills, count(DISTINCT DESYNPUF_ID) AS members,
       sum(TOT_RX_CST_AMT) AS total_cost, sum(PTNT_PAY_AMT) AS patient_paid,
       CAST(sum(PTNT_PAY_AMT) AS DOUBLE) * 100.0 / NULLIF(sum(TOT_RX_CST_AMT), 0) AS patient_share_pct
FROM (SELECT *, {packed_date_sql('SRVC_DT')} AS d FROM (SELECT DISTINCT * FROM drug_events) x) f
WHERE d IS NOT NULL GROUP BY 1, 2
"""

_CLEAN_FILLS_SQL = f"""
SELECT *, {packed_date_sql('SRVC_DT')} AS s FROM (SELECT DISTINCT * FROM drug_events) x
WHERE DESYNPUF_ID IS NOT NULL AND PROD_SRVC_ID IS NOT NULL AND {packed_date_sql('SRVC_DT')} IS NOT NULL
"""

THERAPY_EPISODES_SQL = f"""
WITH g AS (SELECT DESYNPUF_ID, PROD_SRVC_ID, PDE_ID, s,
                  s + (greatest(coalesce(DAYS_SUPLY_NUM, 1), 1) - 1) AS e FROM ({_CLEAN_FILLS_SQL}) f),
h AS (SELECT *, max(e) OVER (PARTITION BY DESYNPUF_ID, PROD_SRVC_ID ORDER BY s, PDE_ID
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM g),
i AS (SELECT *, sum(CASE WHEN pe IS NULL OR date_diff('day', pe, s) > 30 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY DESYNPUF_ID, PROD_SRVC_ID ORDER BY s, PDE_ID ROWS UNBOUNDED PRECEDING) AS ep
      FROM h)
SELECT DESYNPUF_ID, PROD_SRVC_ID, CAST(ep AS INTEGER) AS episode_no, min(s) AS start_date, max(e) AS end_date,
       count(*) AS fills
FROM i GROUP BY 1, 2, 3
"""

# Coverage by explicit days (one row per covered day): a different method from the interval merge.
ADHERENCE_PDC_SQL = f"""
WITH f AS ({_CLEAN_FILLS_SQL}),
p AS (SELECT DESYNPUF_ID, PROD_SRVC_ID, year(s) AS year, count(*) AS fills, min(s) AS p_start
      FROM f GROUP BY 1, 2, 3 HAVING count(*) >= 2),
days AS (SELECT DISTINCT DESYNPUF_ID, PROD_SRVC_ID,
                CAST(unnest(generate_series(CAST(s AS TIMESTAMP), CAST(s + (DAYS_SUPLY_NUM - 1) AS TIMESTAMP),
                                            INTERVAL 1 DAY)) AS DATE) AS d
         FROM f WHERE DAYS_SUPLY_NUM >= 1)
SELECT p.DESYNPUF_ID, p.PROD_SRVC_ID, CAST(p.year AS INTEGER) AS year, p.fills,
       CAST(date_diff('day', p.p_start, make_date(p.year, 12, 31)) + 1 AS INTEGER) AS period_days,
       CAST(count(days.d) AS INTEGER) AS covered_days,
       count(days.d) / (date_diff('day', p.p_start, make_date(p.year, 12, 31)) + 1.0) AS pdc
FROM p LEFT JOIN days ON p.DESYNPUF_ID = days.DESYNPUF_ID AND p.PROD_SRVC_ID = days.PROD_SRVC_ID
                     AND days.d BETWEEN p.p_start AND make_date(p.year, 12, 31)
GROUP BY p.DESYNPUF_ID, p.PROD_SRVC_ID, p.year, p.fills, p.p_start
"""
