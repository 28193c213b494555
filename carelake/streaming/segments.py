"""Structured Streaming jobs over arriving inpatient segment files.

The source is a file stream of Parquet extracts with the raw inpatient schema
fixed (new files dropped next to the first, ``inpatient_claims*.parquet``).
Every job keeps its progress in a checkpoint folder below the shared output
folder, so a stopped job resumes after the last committed micro-batch; each
sink is idempotent per batch, so a replayed batch has no further effect.

- segment ingest: ``foreachBatch`` upsert into the segment table;
- readmission refresh: upsert, then recompute admissions and readmissions for
  the members a batch touched and append them as those members' newest rows;
- admissions by month: a running aggregation with state kept for every
  month, so late rows update their month whenever they arrive;
- late-claim alerts: a stateless filter appended to a file sink, which is
  exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import month_bucket, parse_packed_date
from carelake.plans.audits import utc_date
from carelake.plans.claims import CURRENT_SEGMENTS_SQL, current_segments
from carelake.plans.marts import FCT_READMISSION_SQL, admissions, readmissions
from carelake.plans.segments import merge_batch, read_current, stored_versions
from carelake.plans.staging import packed_date_sql, stage_inpatient
from carelake.schemas import INPATIENT_RAW_SCHEMA
from carelake.session import cut_lineage, output_path, release
from carelake.sources.raw import data_key


def segment_stream(spark: SparkSession, source_glob: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(INPATIENT_RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_glob)


def source_glob(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/inpatient_claims*.parquet"


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --- continuous ingestion into the current-segments table ---------------------


def ingest_segments(stream: DataFrame, out_dir: str) -> None:
    target, quarantine = f"{out_dir}/table", f"{out_dir}/quarantine"

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(batch, target, quarantine, f"epoch_{epoch_id}")

    _run(stream.writeStream.foreachBatch(upsert), f"{out_dir}/checkpoint")


def streaming_segment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_path(spark, "stream_segments", data_key(data_dir))
    ingest_segments(segment_stream(spark, source_glob(data_dir)), out)
    return read_current(spark, f"{out}/table", INPATIENT_RAW_SCHEMA.fieldNames())


# --- readmission fact kept current per member ---------------------------------


def refresh_readmissions(stream: DataFrame, out_dir: str) -> None:
    """Keep the readmission fact of ``stream`` below ``out_dir``; see ``read_readmissions``.

    Each epoch writes the rows of the members it touched into a folder of its
    own, so a replay replaces exactly what the stopped try wrote.
    """
    segments, quarantine = f"{out_dir}/segments", f"{out_dir}/quarantine"

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(batch, segments, quarantine, f"epoch_{epoch_id}")
        log = stored_versions(batch.sparkSession, segments)
        # The table keeps what this batch replaced. So members who lost a claim to another are found
        # here as well, on a replay as on the first try.
        claims = log.where(F.col("batch_id") == f"epoch_{epoch_id}").select("CLM_ID").distinct()
        touched = cut_lineage(log.join(claims, "CLM_ID", "left_semi").select("DESYNPUF_ID")
                              .where(F.col("DESYNPUF_ID").isNotNull()).distinct())
        theirs = log.join(touched, "DESYNPUF_ID", "left_semi").select("CLM_ID").distinct()
        versions = log.join(theirs, "CLM_ID", "left_semi").select(*INPATIENT_RAW_SCHEMA.fieldNames())
        current = current_segments(versions).join(touched, "DESYNPUF_ID", "left_semi")
        fresh = readmissions(admissions(stage_inpatient(current))).withColumn("has_stay", F.lit(True))
        # A row without a stay per touched member outdates the rows of one who lost all stays.
        members = touched.select(F.col("DESYNPUF_ID").alias("beneficiary_id"), F.lit(False).alias("has_stay"))
        (fresh.unionByName(members, allowMissingColumns=True)
         .write.mode("overwrite").parquet(f"{out_dir}/readmissions/epoch={epoch_id}"))
        release(touched)

    _run(stream.writeStream.foreachBatch(apply), f"{out_dir}/checkpoint")


def read_readmissions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact as of the last epoch: every member's rows from the newest epoch that touched the member."""
    log = spark.read.parquet(f"{out_dir}/readmissions")
    newest = log.groupBy("beneficiary_id").agg(F.max("epoch").alias("epoch"))
    return (log.join(newest, ["beneficiary_id", "epoch"]).where("has_stay")
            .select(*[c for c in log.columns if c not in ("has_stay", "epoch")]))


def streaming_readmission_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_path(spark, "stream_readmissions", data_key(data_dir))
    refresh_readmissions(segment_stream(spark, source_glob(data_dir)), out)
    return read_readmissions(spark, out)


# --- running admissions per month ---------------------------------------------


def admissions_by_month(stream: DataFrame, out_dir: str) -> None:
    month = month_bucket(parse_packed_date("CLM_ADMSN_DT")).alias("admission_month")
    counts = (stream.select(month, "CLM_PMT_AMT").where(F.col("admission_month").isNotNull())
              .groupBy("admission_month")
              .agg(F.count(F.lit(1)).alias("segments"),
                   F.sum("CLM_PMT_AMT").cast("decimal(22,2)").alias("total_payment")))
    table = f"{out_dir}/table"

    def publish(changed: DataFrame, epoch_id: int) -> None:
        # Changed months carry their new running totals; replace just those months.
        (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("admission_month").parquet(table))

    _run(counts.writeStream.outputMode("update").foreachBatch(publish), f"{out_dir}/checkpoint")


def streaming_admissions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_path(spark, "stream_months", data_key(data_dir))
    admissions_by_month(segment_stream(spark, source_glob(data_dir)), out)
    return spark.read.parquet(f"{out}/table").select(
        F.col("admission_month").cast("date"), F.col("segments").cast("bigint"), "total_payment")


# --- late-claim alerts ----------------------------------------------------------


def late_alerts(stream: DataFrame, out_dir: str, threshold_days: int = 90) -> None:
    thru = parse_packed_date("CLM_THRU_DT")
    lag = F.datediff(utc_date("RECEIVED_TS"), thru)
    alerts = (stream.select("DESYNPUF_ID", "CLM_ID", "SEGMENT", "RECEIVED_TS", lag.alias("lag_days"))
              .where(F.col("lag_days") > threshold_days))
    _run(alerts.writeStream.format("parquet").option("path", f"{out_dir}/alerts"), f"{out_dir}/checkpoint")


def streaming_late_claim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = output_path(spark, "stream_alerts", data_key(data_dir))
    late_alerts(segment_stream(spark, source_glob(data_dir)), out)
    return spark.read.parquet(f"{out}/alerts").select(
        "DESYNPUF_ID", "CLM_ID", "SEGMENT", "RECEIVED_TS", F.col("lag_days").cast("int"))


# --- reference SQL (DuckDB) over the raw tables, used to test the jobs above ---

SEGMENT_INGEST_SQL = CURRENT_SEGMENTS_SQL

READMISSION_REFRESH_SQL = FCT_READMISSION_SQL.replace(
    "FROM inpatient_claims WHERE DESYNPUF_ID IS NOT NULL",
    f"FROM ({CURRENT_SEGMENTS_SQL}) cur WHERE DESYNPUF_ID IS NOT NULL")

ADMISSIONS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', {packed_date_sql('CLM_ADMSN_DT')}) AS DATE) AS admission_month,
       count(*) AS segments, sum(CLM_PMT_AMT) AS total_payment
FROM inpatient_claims WHERE {packed_date_sql('CLM_ADMSN_DT')} IS NOT NULL GROUP BY 1
"""

LATE_ALERTS_SQL = f"""
SELECT DESYNPUF_ID, CLM_ID, SEGMENT, RECEIVED_TS, lag_days FROM (
  SELECT *, CAST(date_diff('day', {packed_date_sql('CLM_THRU_DT')}, CAST(timezone('UTC', RECEIVED_TS) AS DATE))
                 AS INTEGER) AS lag_days
  FROM inpatient_claims) x
WHERE lag_days > 90
"""
