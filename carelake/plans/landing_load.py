"""Raw load of CSV landing files into typed raw tables.

Inpatient extracts (``inpatient_extract_*``) load into ``inpatient_claims``;
yearly member summaries (``beneficiary_summary_<year>_*``) into
``beneficiary_<year>``. Bad lines go to a quarantine table with their reason.
Each load writes into a folder ``load=<n>`` of every table, and its files enter
the ledger only after all their rows are written. A rerun after a stop takes the
same number and replaces what the stopped load left, so rows are neither lost
nor doubled.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import LANDING_INPATIENT_COLUMNS, LANDING_MEMBER_COLUMNS
from carelake.session import matching_paths, output_path
from carelake.sources.landing import accepted, bind_records, infer_types, rejected
from carelake.sources.raw import data_key, read_table

INPATIENT_FILES = r"^inpatient_extract_"
MEMBER_FILES = r"^beneficiary_summary_([0-9]{4})_"


def _target(file_name: str = "FILE_NAME"):
    year = F.regexp_extract(F.col(file_name), MEMBER_FILES, 1)
    return (F.when(F.col(file_name).rlike(INPATIENT_FILES), F.lit("inpatient_claims"))
            .when(year != "", F.concat(F.lit("beneficiary_"), year)))


def inpatient_bound(lines: DataFrame) -> DataFrame:
    return bind_records(lines.where(F.col("FILE_NAME").rlike(INPATIENT_FILES)), LANDING_INPATIENT_COLUMNS)


def member_bound(lines: DataFrame) -> DataFrame:
    year = F.regexp_extract(F.col("FILE_NAME"), MEMBER_FILES, 1).cast("int").alias("calendar_year")
    bound = bind_records(lines.where(F.col("FILE_NAME").rlike(MEMBER_FILES)), LANDING_MEMBER_COLUMNS,
                         extra=[year])
    return bound.select("FILE_NAME", "LINE_NO", "LINE", "calendar_year",
                        *[c for c, _ in LANDING_MEMBER_COLUMNS], "reason")


def rejects_of(lines: DataFrame) -> DataFrame:
    return rejected(inpatient_bound(lines)).unionByName(rejected(member_bound(lines)))


def landing_inpatient_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(inpatient_bound(read_table(spark, data_dir, "landing_lines")))


def landing_beneficiary_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted(member_bound(read_table(spark, data_dir, "landing_lines")))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejects_of(read_table(spark, data_dir, "landing_lines"))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    return infer_types(read_table(spark, data_dir, "landing_lines"))


def landing_positional_load(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "landing_lines").where(F.col("FILE_NAME").rlike(INPATIENT_FILES))
    return accepted(bind_records(lines, LANDING_INPATIENT_COLUMNS, by_position=True))


def _write_load(lines: DataFrame, out_dir: str, load: int) -> DataFrame:
    """Write the rows and rejects of ``lines`` as load number ``load``. Returns, per
    file, its target and its numbers of record lines, loaded and rejected rows."""
    spark = lines.sparkSession
    # Each parse feeds several writes; keep it once (memory, spilling to disk).
    inpatient = inpatient_bound(lines).persist(StorageLevel.MEMORY_AND_DISK)
    members = member_bound(lines).persist(StorageLevel.MEMORY_AND_DISK)
    # One table per calendar year: a short list, whatever the number of files.
    years = sorted(r[0] for r in members.select("calendar_year").distinct().collect())
    tables = {"inpatient_claims": accepted(inpatient)}
    for year in years:
        tables[f"beneficiary_{year}"] = accepted(members).where(F.col("calendar_year") == year)
    tables["quarantine"] = rejected(inpatient).unionByName(rejected(members))
    counts = []
    for name, rows in tables.items():
        path = f"{out_dir}/{name}/load={load}"
        rows.write.mode("overwrite").parquet(path)
        kind = "rejected" if name == "quarantine" else "loaded"
        counts.append(spark.read.parquet(path).select("FILE_NAME", F.lit(kind).alias("kind")))
    inpatient.unpersist()
    members.unpersist()
    per_file = (reduce(DataFrame.unionByName, counts).groupBy("FILE_NAME")
                .agg(F.count_if(F.col("kind") == "loaded").alias("loaded"),
                     F.count_if(F.col("kind") == "rejected").alias("rejected")))
    return (_landing_files(lines).join(per_file, "FILE_NAME", "left")
            .select("FILE_NAME", "target", "record_lines",
                    F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
                    F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected")))


def _landing_files(lines: DataFrame) -> DataFrame:
    return (lines.select("FILE_NAME", _target().alias("target"), "LINE_NO")
            .where(F.col("target").isNotNull())
            .groupBy("FILE_NAME", "target")
            .agg(F.count(F.when(F.col("LINE_NO") != 1, 1)).cast("bigint").alias("record_lines")))


def load_landing(lines: DataFrame, out_dir: str) -> DataFrame:
    """Whole raw load of ``lines`` into ``out_dir``; loaded and rejected counts per target."""
    return (_write_load(lines, out_dir, 0).groupBy("target")
            .agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                 F.sum("loaded").cast("bigint").alias("loaded"),
                 F.sum("rejected").cast("bigint").alias("rejected"))
            .orderBy("target"))


def raw_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_landing(read_table(spark, data_dir, "landing_lines"), 
                        output_path(spark, "raw_landing", data_key(data_dir)))


def load_with_ledger(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load the files of ``lines`` that the ledger doesn't list yet, in one pass, and
    return the ledger: one row per file with its counts."""
    spark = lines.sparkSession
    ledger, load = f"{out_dir}/ledger", 0
    if matching_paths(spark, ledger):
        done = spark.read.parquet(ledger)
        load = done.agg(F.max("load")).first()[0] + 1
        lines = lines.join(done.select("FILE_NAME"), "FILE_NAME", "left_anti").select(*lines.columns)
    if not lines.where(_target().isNotNull()).isEmpty():
        _write_load(lines, out_dir, load).write.mode("overwrite").parquet(f"{ledger}/load={load}")
    elif load == 0:
        return _landing_files(lines).withColumns({k: F.lit(0).cast("bigint") for k in ("loaded", "rejected")})
    return spark.read.parquet(ledger).drop("load")


def landing_file_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_with_ledger(read_table(spark, data_dir, "landing_lines"),
                            output_path(spark, "landing_ledger", data_key(data_dir)))
