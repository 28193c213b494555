"""Mix sources to target weights by hash thresholds.

Each source gets a target number of words. Whole copies of the source serve
the whole part of target / size; the rest is served by the documents whose
hash lies below a threshold. The threshold is found without sorting: words are
summed by source and leading hash bits, the bucket in which the running sum
passes the budget is the only one summed again by its next bits, until it
holds one hash value. Budgets are nested: a smaller target takes a subset.

A source with no words takes nothing. Null sources form one source, ordered
last. Null texts have no words. Repeated rows share a hash and are taken
together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage, release

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
STEP_BITS = 12


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame) -> DataFrame:
    """One slim row per document: ``doc_id, source, size, spot``; ``spot`` is its
    place on the hash line, the same in every run."""
    return docs.select(
        "doc_id", "source", word_count("text").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("spot"))


def _ranked(sizes: DataFrame) -> DataFrame:
    # Rank over all sources without bringing them into one task: rank within a
    # range of sources, plus the number of sources in earlier ranges.
    dealt = cut_lineage(sizes.repartitionByRange(F.col("source").asc_nulls_last())
                        .withColumn("part", F.spark_partition_id()))
    before = dealt.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    return (dealt.withColumn("within", within).join(before, "part")
            .select("source", "source_size", (F.col("before") + F.col("within") - 1).alias("rank")))


def source_targets(sized: DataFrame, *, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source, source_size, target`` for each source.

    Sources in code-point order take the weights in turn and share ``budget``
    times all words. No target exceeds ``most`` times its source's size; what
    is cut off is shared again by weight until every target fits.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turns = F.array(*(F.lit(float(w)) for w in weights))
    sources = cut_lineage(_ranked(sizes).withColumn(
        "weight", F.get(turns, (F.col("rank") % len(weights)).cast("int"))))
    cap = F.col("source_size") * most
    total, share = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    to_share, level, full = budget * (total or 0), 0.0, -1
    while share:
        level = max(to_share, 0.0) / share
        fits = F.col("weight") * level <= cap
        capped, spent, share = sources.agg(
            F.count_if(~fits), F.sum(F.when(~fits, cap)), F.sum(F.when(fits, F.col("weight")))).first()
        if capped == full:
            break
        full, to_share = capped, budget * total - (spent or 0)
    return sources.select("source", "source_size",
                          F.least(cap, F.col("weight") * level).alias("target"))


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, copies, below``: every document of the
    source is taken ``copies`` times, and once more if its ``spot < below``."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = cut_lineage(targets.withColumn("copies", copies.cast("int")).withColumn(
        "left", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")).withColumn("done", F.col("left") <= 0)
        .withColumn("below", F.lit(0).cast("long")))
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        open_ = state.where(~F.col("done"))
        if open_.isEmpty():
            break
        inside = (sized.alias("d").join(
            open_.select("source", "prefix", "left").alias("s"),
            F.col("d.source").eqNullSafe(F.col("s.source"))
            & (F.shiftrightunsigned("d.spot", shift + STEP_BITS) == F.col("s.prefix")))
            .groupBy(F.col("d.source").alias("source"), F.shiftrightunsigned("d.spot", shift).alias("bucket"))
            .agg(F.sum("d.size").alias("words"), F.first("s.left").alias("left"),
                 F.min("d.spot").alias("low"), F.max("d.spot").alias("high")))
        order = Window.partitionBy("source").orderBy("bucket")
        crossing = (inside.withColumn("before", F.sum("words").over(order) - F.col("words"))
                    .where((F.col("before") <= F.col("left"))
                           & (F.col("left") < F.col("before") + F.col("words")))
                    .select("source", "bucket", "words", "low", "high",
                            (F.col("left") - F.col("before")).alias("rest")))
        # One hash value left in the bucket: take it if that comes closer to the target.
        single = F.col("low") == F.col("high")
        found = F.when(F.col("rest") * 2 >= F.col("words"), F.col("high") + 1).otherwise(F.col("low"))
        following = cut_lineage(state.alias("s").join(
            crossing.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source"))
            & ~F.col("s.done"), "left").select(
            "s.source", "s.source_size", "s.target", "s.copies",
            F.coalesce("c.rest", "s.left").alias("left"), F.coalesce("c.bucket", "s.prefix").alias("prefix"),
            (F.col("s.done") | F.coalesce(single, F.lit(True))).alias("done"),
            F.when(F.col("s.done"), F.col("s.below"))
            .when(F.col("c.bucket").isNull(), F.lit(1 << HASH_BITS)).when(single, found)
            .otherwise(F.shiftleft("c.bucket", shift)).alias("below")))
        release(state)
        state = following
    return state.select("source", "source_size", "target", "copies", "below")


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))


def _times_taken() -> Column:
    return F.col("p.copies") + (F.col("d.spot") < F.col("p.below")).cast("int")


def mix_sources(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as its source's target asks."""
    sized = cut_lineage(sized_documents(docs))
    plan = hash_thresholds(sized, source_targets(sized))
    spot = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)
    rows = docs.select("source", spot.alias("spot"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    return (_with_plan(rows, plan)
            .select(F.explode(F.array_repeat("d.row", _times_taken())).alias("row")).select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, with its source's size and target."""
    sized = cut_lineage(sized_documents(spark.read.parquet(f"{data_dir}/documents.parquet")))
    plan = hash_thresholds(sized, source_targets(sized))
    return _with_plan(sized, plan).select(
        "d.doc_id", "d.size", "p.source_size", "p.target",
        (F.col("d.size") * _times_taken()).cast("long").alias("taken"))
