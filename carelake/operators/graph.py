"""Iterative graph algorithms over edge DataFrames.

Both algorithms keep the vertex state as a DataFrame and advance it with a
join against the edges plus an aggregation per vertex. The state is stored
as Parquet in the shared folder between convergence checks
(``session.cut_lineage``), which cuts the growing lineage and lets a lost
executor's work be read back from storage instead of replaying all rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import cut_lineage, release


def _both_directions(edges: DataFrame, src: str, dst: str) -> DataFrame:
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
        edges.select(F.col(dst).alias("src"), F.col(src).alias("dst")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every vertex with the smallest vertex id of its component.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label. Rounds stop when no label changes.
    """
    arcs = _both_directions(edges, src, dst).distinct().cache()
    labels = (arcs.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("label"))
              .withColumnRenamed("src", "v"))
    stored = labels = cut_lineage(labels)
    while True:
        via_edges = (arcs.join(labels.withColumnRenamed("v", "dst"), "dst")
                     .groupBy("src").agg(F.min("label").alias("nl"))
                     .withColumnRenamed("src", "v"))
        step = labels.join(via_edges, "v", "left").select(
            "v", F.col("label").alias("old"), F.least("label", F.coalesce("nl", "label")).alias("label"))
        # Pointer jumping: adopt the label of the current label.
        hop = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.v"), "left").select(
            F.col("a.v").alias("v"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
            .alias("label"), F.col("a.old").alias("old"))
        hop = cut_lineage(hop)
        changed = not hop.where("label != old").isEmpty()
        release(stored)
        stored, labels = hop, hop.select("v", "label")
        if not changed:
            break
    arcs.unpersist()
    return labels


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, rel_tol: float = 1e-10,
             rounds_per_block: int = 10) -> DataFrame:
    """Weighted PageRank of an undirected graph; scores sum to 1.

    score(v) = (1 - d) / n + d * sum over neighbours u of score(u) * w(u, v) / W(u),
    W(u) being the total edge weight of u. Without the first term the scores of a
    connected graph would be in proportion to W, so iteration starts from there.
    Rounds are planned in blocks. A round shrinks what is missing by d at least, so
    the last round of a block bounds it, and iteration stops once that is no more
    than ``rel_tol`` of any score. Edges are computed once; numbers as vertex ids
    make the rounds over many edges cheaper than text.
    """
    w = F.col(weight).cast("double").alias("w")
    arcs = cut_lineage(edges.select(F.inline(F.array(
        F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"), w),
        F.struct(F.col(dst).alias("src"), F.col(src).alias("dst"), w)))))
    vertices = cut_lineage(arcs.where(F.col("src").isNotNull()).groupBy(F.col("src").alias("v"))
                           .agg(F.sum("w").alias("total_w")))
    n, all_w = vertices.agg(F.count(F.lit(1)), F.sum("total_w")).first()
    if n == 0:
        return vertices.select("v", F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n

    def advance(scores: DataFrame) -> DataFrame:
        shares = scores.select(F.col("v").alias("src"), (F.col("score") / F.col("total_w")).alias("share"))
        received = (arcs.join(shares, "src").groupBy(F.col("dst").alias("v"))
                    .agg(F.sum(F.col("share") * F.col("w")).alias("s")))
        return vertices.join(received, "v", "left").select(
            "v", "total_w", (F.lit(base) + F.lit(damping) * F.coalesce("s", F.lit(0.0))).alias("score"))

    scores = cut_lineage(vertices.select(
        "v", "total_w", (F.lit(base) + F.lit(damping) * F.col("total_w") / F.lit(all_w)).alias("score")))
    while True:
        before = scores
        for _ in range(rounds_per_block - 1):
            before = advance(before)
        before = cut_lineage(before)
        new = cut_lineage(advance(before).join(before.select("v", F.col("score").alias("old")), "v"))
        moved = new.agg(F.max(F.abs(F.col("score") - F.col("old")) / F.col("score"))).first()[0]
        release(scores)
        release(before)
        scores = new
        if moved is not None and moved * damping / (1.0 - damping) < rel_tol:
            break
    release(arcs)
    release(vertices)
    return scores.select("v", "score")
