"""Where jobs keep what they write: tables, snapshots, checkpoints and state.

Everything goes below the shared folder that the cluster names in
``spark.checkpoint.dir`` (or below ``carelake.output.dir`` when a user sets
that, or the session's warehouse folder when neither is set), so that written
tables and streaming state survive the loss of any executor and are visible
to every node.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    """Shared folder for the tables and files that jobs publish."""
    root = (spark.conf.get("carelake.output.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir"))
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), "carelake", *parts])


def write_table(df: DataFrame, path: str, *, partition_by: tuple[str, ...] = (),
                fmt: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Reading back cuts the lineage: later steps start from the stored files,
    not from a recomputation of the whole plan.
    """
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern, in any store that Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath()) for status in found or ()]


_STAGES: dict[int, str] = {}


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store an intermediate result in the shared folder and continue from the
    stored copy.

    Writing Parquet computes the plan once (an RDD checkpoint would compute
    it twice, once to count and once to save), cuts the lineage of iterative
    jobs, and lets a lost executor's work be read back instead of recomputed.
    """
    spark = df.sparkSession
    path = output_path(spark, "_stages", uuid.uuid4().hex)
    df.write.parquet(path)
    staged = spark.read.parquet(path)
    _STAGES[id(staged)] = path
    return staged


def release(df: DataFrame) -> None:
    """Delete the stored copy behind a DataFrame returned by ``cut_lineage``
    in this run, once nothing reads from it any more."""
    path = _STAGES.pop(id(df), None)
    if path is not None:
        spark = df.sparkSession
        p = spark._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)
