"""Keyed one-way masking of member ids before sharing the raw tables.

The mask is the lower-case hex HMAC-SHA256 of the id's UTF-8 bytes under the
key, built from Spark's native ``sha2`` over binary values:
HMAC(K, m) = H((K' xor opad) || H((K' xor ipad) || m)), K' the key padded to
the 64-byte block (hashed first when longer). It runs in the JVM on every
executor; only the two padded keys are computed on the driver.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import RAW_TABLES
from carelake.session import output_path, write_table
from carelake.sources.raw import read_table

_BLOCK = 64


def _padded_keys(key: str) -> tuple[bytes, bytes]:
    k = key.encode("utf-8")
    if len(k) > _BLOCK:
        k = hashlib.sha256(k).digest()
    k = k.ljust(_BLOCK, b"\0")
    return bytes(b ^ 0x36 for b in k), bytes(b ^ 0x5C for b in k)


def hmac_sha256_hex(c: Column, key: str) -> Column:
    """Lower-case hex HMAC-SHA256 of a string column under ``key``; NULL stays NULL."""
    inner_key, outer_key = _padded_keys(key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_key), F.encode(c, "UTF-8")), 256))
    return F.when(c.isNotNull(), F.sha2(F.concat(F.lit(outer_key), inner), 256))


def mask_tables(tables: dict[str, DataFrame], key: str, out_dir: str) -> DataFrame:
    """Write masked copies of ``tables`` to ``out_dir/<name>`` and return the
    id-to-mask mapping, written apart at ``out_dir/../mask_mapping``."""
    ids = None
    for name, df in tables.items():
        masked = df.withColumn("DESYNPUF_ID", hmac_sha256_hex(F.col("DESYNPUF_ID"), key))
        masked.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        part = df.select("DESYNPUF_ID").where(F.col("DESYNPUF_ID").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    mapping = ids.distinct().select("DESYNPUF_ID", hmac_sha256_hex(F.col("DESYNPUF_ID"), key).alias("masked_id"))
    return write_table(mapping, f"{out_dir.rstrip('/')}_mapping")


def masked_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask every raw table with the key in ``carelake.mask.key``.

    Without a configured key a random one is drawn for the run, so masks are
    consistent across tables within the run but cannot be reversed or
    reproduced later.
    """
    key = spark.conf.get("carelake.mask.key", None) or secrets.token_hex(32)
    tables = {t: read_table(spark, data_dir, t) for t in RAW_TABLES}
    return mask_tables(tables, key, output_path(spark, "masked"))
