"""Current inpatient segments: batch upserts and version history.

The segment table is a current table plus the batches that arrived since, one
folder ``batch_id=<id>`` each. An upsert writes the newest versions within its
own batch and nothing else, so its cost follows the batch. After ``FOLD_AFTER``
batches the next one starts a new generation of the table, whose folder
``batch_id=base`` holds one row per claim and segment; reads never see more than
that many batches. Readers take the newest receipt over base and batches. As the
newest receipt wins in any order and a replayed batch replaces only its own
folder, a stop at any point, a replay or a late batch leaves the same table.
Earlier generations stay in place until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.plans.claims import CURRENT_SEGMENTS_SQL, current_segments
from carelake.session import matching_paths, output_path
from carelake.sources.raw import data_key, read_table

FOLD_AFTER = 8


def _generation(spark: SparkSession, target: str) -> tuple[int, str]:
    """Number and folder of the newest generation whose base was written completely (0 has none)."""
    done = matching_paths(spark, f"{target}/generation=*/batch_id=base/_SUCCESS")
    number = max((int(path.split("/generation=")[1].split("/")[0]) for path in done), default=0)
    return number, f"{target}/generation={number}"


def stored_versions(spark: SparkSession, target: str) -> DataFrame:
    """All rows that the table needs to find its current ones, with their ``batch_id``."""
    return spark.read.parquet(_generation(spark, target)[1])


def fold(spark: SparkSession, target: str) -> None:
    """Start a new generation: base and batches become one row per claim and segment."""
    number, _ = _generation(spark, target)
    current = current_segments(stored_versions(spark, target).drop("batch_id"))
    current.write.mode("overwrite").parquet(f"{target}/generation={number + 1}/batch_id=base")


def merge_batch(batch: DataFrame, target: str, quarantine: str, batch_id: str) -> None:
    """Upsert ``batch`` into the segment table at ``target``.

    Rows with a NULL claim id are not merged; they are written to
    ``quarantine``. A replay under the same ``batch_id`` rewrites the same rows.
    Batches are folded before a new one is written, never with it, so the state
    before the newest batch stays readable.
    """
    spark = batch.sparkSession
    (batch.where(F.col("CLM_ID").isNull())
     .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))
    folder = _generation(spark, target)[1]
    waiting = [p for p in matching_paths(spark, f"{folder}/batch_id=*") if not p.endswith("=base")]
    if len(waiting) >= FOLD_AFTER and not any(p.endswith(f"={batch_id}") for p in waiting):
        fold(spark, target)
        folder = _generation(spark, target)[1]
    current_segments(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_current(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The newest version of every (claim, segment) in the table at ``target``."""
    return current_segments(stored_versions(spark, target).select(*columns))


def delivery_id(rows: DataFrame) -> str:
    """A name for the content of ``rows``, whatever their order: only a true replay repeats it."""
    h = F.xxhash64(*rows.columns)
    n, mixed, total = rows.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(F.pmod(h, F.lit(1 << 31)))).first()
    return f"{n}_{(mixed or 0) & (1 << 64) - 1:x}_{total or 0:x}"


def apply_delivery(raw: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Apply ``raw`` to the target in batches of one receipt year each, and publish the
    current table: one row per claim and segment."""
    spark = raw.sparkSession
    year = F.year(F.col("RECEIVED_TS"))
    # Receipt years are a handful of values, listed on the driver; NULL is one of them.
    for (y,) in raw.select(year).distinct().collect():
        batch = raw.where(year.eqNullSafe(F.lit(y)))
        merge_batch(batch, target, quarantine, f"{y}_{delivery_id(batch)}")
    fold(spark, target)
    return stored_versions(spark, target).select(*raw.columns)


def incremental_segment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_path(spark, "current_segments", data_key(data_dir))
    return apply_delivery(read_table(spark, data_dir, "inpatient_claims"), f"{root}/table", f"{root}/quarantine")


def version_history(raw: DataFrame) -> DataFrame:
    """Versions of each (claim, segment) by receipt time with validity intervals."""
    versions = (raw.where(F.col("CLM_ID").isNotNull())
                .select("CLM_ID", "SEGMENT", "RECEIVED_TS", "DESYNPUF_ID", "CLM_PMT_AMT")
                .dropDuplicates(["CLM_ID", "SEGMENT", "RECEIVED_TS"]))
    w = Window.partitionBy("CLM_ID", "SEGMENT").orderBy("RECEIVED_TS")
    nxt = F.lead("RECEIVED_TS").over(w)
    return versions.select(
        "CLM_ID", "SEGMENT", F.row_number().over(w).cast("int").alias("version_no"),
        F.col("RECEIVED_TS").alias("valid_from"), nxt.alias("valid_to"), nxt.isNull().alias("is_current"),
        "DESYNPUF_ID", "CLM_PMT_AMT",
        (F.col("CLM_PMT_AMT") - F.lag("CLM_PMT_AMT").over(w)).cast("decimal(13,2)").alias("payment_change"))


def claim_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_history(read_table(spark, data_dir, "inpatient_claims"))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

CURRENT_SEGMENTS_TABLE_SQL = CURRENT_SEGMENTS_SQL

VERSION_HISTORY_SQL = """
WITH v AS (SELECT CLM_ID, SEGMENT, RECEIVED_TS, any_value(DESYNPUF_ID) AS DESYNPUF_ID,
                  any_value(CLM_PMT_AMT) AS CLM_PMT_AMT
           FROM inpatient_claims WHERE CLM_ID IS NOT NULL GROUP BY 1, 2, 3)
SELECT CLM_ID, SEGMENT,
       CAST(row_number() OVER w AS INTEGER) AS version_no, RECEIVED_TS AS valid_from,
       lead(RECEIVED_TS) OVER w AS valid_to, lead(RECEIVED_TS) OVER w IS NULL AS is_current,
       DESYNPUF_ID, CLM_PMT_AMT, CLM_PMT_AMT - lag(CLM_PMT_AMT) OVER w AS payment_change
FROM v WINDOW w AS (PARTITION BY CLM_ID, SEGMENT ORDER BY RECEIVED_TS)
"""
