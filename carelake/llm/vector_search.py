"""Nearest neighbours by largest inner product, with an inverted multi-index.

Vectors are cut into two halves and each half is quantised by its own
codebook, so ``k`` centroids a side make ``k * k`` cells. A query walks the
pairs of centroids in the order of their summed distance, with a heap, until
the cells it has seen hold ``PROBED`` of all vectors, and enough for a full
answer; those are ranked by their exact inner product. To make distance agree with inner product for vectors of
any length, each half is given one more component that brings it to the
longest half's length.

The codebooks are fitted on at most ``SAMPLE`` vectors; the index holds every
vector. Cells are stored in blocks of bounded size, and each task ranks a block
of queries against a block of vectors. Of equal vectors, only as many are
compared as an answer can hold, the smallest ids first; the others could not
be in it.

Vectors that are null, all zeros, or hold null or non-finite components take
no part, neither as queries nor as candidates.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage

CENTROIDS = 64
SAMPLE = 16_384
#: Share of all vectors that a query looks at. Unclustered vectors need this much for a recall of 0.9.
PROBED = 0.5
#: Groups that the first half's centroids are dealt into, and the most vectors or queries in a block.
GROUPS, BLOCK = 8, 8192


def _usable(vector: str) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _lengthened(half: np.ndarray, longest: float) -> np.ndarray:
    short = np.sqrt(np.maximum(longest**2 - (half**2).sum(axis=1), 0))
    return np.column_stack([half, short])


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def _codebook(points: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm; a fixed seed makes reruns agree."""
    centroids = points[np.random.default_rng(7).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        counts = np.bincount(nearest, minlength=len(centroids))
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


class MultiIndex:
    """Two codebooks and the number of vectors in each cell."""

    def __init__(self, sample: np.ndarray, k: int = CENTROIDS) -> None:
        self.split = sample.shape[1] // 2
        halves = sample[:, :self.split], sample[:, self.split:]
        self.longest = [float(np.sqrt((h**2).sum(axis=1).max())) for h in halves]
        self.books = [_codebook(_lengthened(h, n), k) for h, n in zip(halves, self.longest)]
        self.sizes = np.zeros((len(self.books[0]), len(self.books[1])), np.int64)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        halves = vectors[:, :self.split], vectors[:, self.split:]
        first, second = (_distances(_lengthened(h, n), b).argmin(axis=1)
                         for h, n, b in zip(halves, self.longest, self.books))
        return first, second

    def probe(self, query: np.ndarray, wanted: int) -> Iterator[tuple[int, int]]:
        """Cells by summed distance to ``query``, until they hold ``wanted`` vectors."""
        halves = query[None, :self.split], query[None, self.split:]
        # As a query, a half has no added component: its distance then falls with the inner product.
        far = [_distances(np.column_stack([h, [0.0]]), b)[0] for h, b in zip(halves, self.books)]
        order = [np.argsort(d, kind="stable") for d in far]
        near = [d[o].tolist() for d, o in zip(far, order)]
        heap, seen = [(near[0][0] + near[1][0], 0, 0)], 0
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = int(order[0][i]), int(order[1][j])
            if self.sizes[cell]:
                seen += int(self.sizes[cell])
                yield cell
            if j + 1 < len(near[1]):
                heapq.heappush(heap, (near[0][i] + near[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near[0]):
                heapq.heappush(heap, (near[0][i + 1] + near[1][0], i + 1, 0))


def _ranked(k: int):
    """Ranks the queries of a block against its vectors."""
    def rank(block: pd.DataFrame) -> pd.DataFrame:
        queries, rows = block[block["cells"].notna()], block[block["cells"].isna()]
        out = []
        if len(queries) and len(rows):
            vectors, ids = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy()
            cells = rows["cell"].to_numpy().astype(np.int64)
            for first in range(0, len(queries), 256):
                some = queries.iloc[first:first + 256]
                points = np.stack(some["vector"]).astype(np.float64)
                scores = points @ vectors.T
                for at, (query, probed) in enumerate(zip(some["vec_id"], some["cells"])):
                    allowed = np.zeros(CENTROIDS * CENTROIDS, bool)
                    allowed[probed] = True
                    found = np.flatnonzero(allowed[cells] & (ids != query))
                    own = scores[at, found]
                    if len(found) > k:
                        # Ties with the last place all stay; the final ranking decides.
                        least = np.partition(own, len(own) - k)[len(own) - k]
                        found = found[own >= least - 1e-12 * max(abs(least), 1.0)]
                    exact = (vectors[found] * points[at]).sum(axis=1)
                    out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found], "score": exact}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    return rank


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, probed: float = PROBED) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row (``vec_id, vector``) that is a query, the
    ``k`` others of largest inner product found, ties to the smaller id."""
    usable = cut_lineage(vectors.where(_usable("vector") & F.col("vec_id").isNotNull())
                         .select(F.col("vec_id").cast("long"), "vector", is_query.alias("is_query")))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    if sample.empty:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = MultiIndex(np.stack(sample["vector"]).astype(np.float64))

    def with_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                first, second = index.cells(np.stack(rows["vector"]).astype(np.float64))
                yield rows.assign(cell=(first * CENTROIDS + second).astype("int32"))

    same = Window.partitionBy("vector").orderBy("vec_id")
    # k + 1: a query is not its own neighbour.
    entries = cut_lineage(usable.select("vec_id", "vector").withColumn("copy", F.row_number().over(same))
                          .where(F.col("copy") <= k + 1).select("vec_id", "vector")
                          .mapInPandas(with_cell, "vec_id long, vector array<float>, cell int"))
    for cell, size in entries.groupBy("cell").count().collect():  # at most CENTROIDS ** 2 cells
        index.sizes[divmod(cell, CENTROIDS)] = size
    wanted = max(int(np.ceil(probed * index.sizes.sum())), k + 1)
    by_group = np.bincount(np.arange(len(index.sizes)) % GROUPS, index.sizes.sum(axis=1), GROUPS)
    parts = np.maximum(np.ceil(by_group / BLOCK), 1).astype(int).tolist()
    queries = usable.where("is_query").select("vec_id", "vector")
    query_parts = max(1, -(-queries.count() // BLOCK))

    def with_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            probes = []
            for vector in rows["vector"]:
                groups: dict[int, list[int]] = {}
                for i, j in index.probe(vector.astype(np.float64), wanted):
                    groups.setdefault(i % GROUPS, []).append(i * CENTROIDS + j)
                probes.append([{"group": g, "cells": c} for g, c in groups.items()])
            yield rows.assign(probes=probes)

    part_count = F.get(F.array(*map(F.lit, parts)), F.col("group"))
    probes = (queries.mapInPandas(with_probes, "vec_id long, vector array<float>, "
                                  "probes array<struct<group:int,cells:array<int>>>")
              .select("vec_id", "vector", F.inline("probes"))
              .select("vec_id", "vector", F.lit(None).cast("int").alias("cell"), "cells", "group",
                      F.explode(F.sequence(F.lit(0), part_count - 1)).alias("part"),
                      F.pmod(F.xxhash64("vec_id"), F.lit(query_parts)).cast("int").alias("query_part")))
    group = F.pmod(F.floor(F.col("cell") / CENTROIDS), F.lit(GROUPS)).cast("int")
    blocks = (entries.withColumn("group", group)
              .select("vec_id", "vector", "cell", F.lit(None).cast("array<int>").alias("cells"), "group",
                      F.pmod(F.xxhash64("vec_id"), part_count).cast("int").alias("part"),
                      F.explode(F.sequence(F.lit(0), F.lit(query_parts - 1))).alias("query_part")))
    found = (blocks.unionByName(probes).groupBy("group", "part", "query_part")
             .applyInPandas(_ranked(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(rows.select("vec_id", F.col("embedding").alias("vector")), F.col("vec_id") % 20 == 0)
