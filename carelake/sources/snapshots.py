"""Single-file CSV snapshots of small reports.

Spark writes a folder of part files; a snapshot is one named file. The report
is written with one partition into a fresh folder beside the target, the one
part file is renamed onto the target name through the Hadoop file system API
(an atomic replace of an earlier snapshot), and the staging folder this call
created is removed. Only bounded reports (a headline
row, six cohorts, one row per month) go through here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _format_double(c):
    # Rounded to 6 decimals, written without exponent and without trailing zeros; NULL stays NULL.
    txt = F.format_string("%.6f", F.round(c, 6))
    txt = F.regexp_replace(txt, "0+$", "")
    return F.when(c.isNotNull(), F.regexp_replace(txt, r"\.$", ".0"))


def snapshot_frame(report: DataFrame) -> DataFrame:
    """The report as text columns with upper-case names, ready for CSV."""
    cols = []
    for f in report.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = _format_double(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name.upper()))
    return report.select(*cols)


def write_csv_snapshot(report: DataFrame, path: str) -> str:
    """Write ``report`` as the single CSV file ``path`` (header, no index) and
    return its header line. An earlier file at ``path`` is replaced."""
    spark = report.sparkSession
    frame = snapshot_frame(report)
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    staging = f"{path}.{uuid.uuid4().hex}.tmp"
    (frame.coalesce(1).write.mode("overwrite")
     .option("header", True).option("emptyValue", "").option("nullValue", "")
     .csv(staging))
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path)
             if s.getPath().getName().startswith("part-")]
    if not parts:
        # An empty report still gets its header line.
        empty = jvm.org.apache.hadoop.fs.Path(f"{staging}/part-00000.csv")
        out = fs.create(empty, True)
        out.write(bytearray((",".join(frame.columns) + "\n").encode("utf-8")))
        out.close()
        parts = [empty]
    # Atomic replace of an earlier snapshot: rename with the overwrite option.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    rename_opts = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    opts = spark.sparkContext._gateway.new_array(rename_opts, 1)
    opts[0] = rename_opts.OVERWRITE
    context.rename(parts[0], target, opts)
    # The staging folder was created by this call; remove it.
    fs.delete(staging_path, True)
    return ",".join(frame.columns)
