"""Group documents whose texts are near copies of each other.

Texts are compared by their runs of five words, each weighted by how often it
occurs; two texts are linked when their weighted Jaccard similarity is 0.8 or
more, and a class is a connected component of links. DartMinHash signatures
cut into bands propose candidates; links are decided on the full sets of runs.

Exact copies are merged before anything is compared. Within a band's bucket
every text is first compared with one leader, which settles nearly all large
groups in linear work. Buckets that still hold several classes are compared
in full, in square blocks of bounded size, and each block returns a spanning
forest instead of its pairs. So no link is dropped, and no group, however
large, meets in one task.

A text without words, or a null text, is in a class of its own. The class id
is the smallest doc_id in the class (null if it has none).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import darts
from carelake.llm.words import word_hashes
from carelake.operators.graph import connected_components
from carelake.session import cut_lineage, release

SHINGLE = 5
SIMILARITY = 0.8
#: 20 bands of 5 coordinates miss a pair of similarity 0.8 once in about 3,000.
BANDS, ROWS = 20, 5
#: Most texts on one side of a block that is compared in full.
BLOCK = 1024
#: Words that a Python worker looks at together.
SLICE = 500_000


def _runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    # Word runs of all texts of the batch as region ids, and the row of each.
    column = batch.column("hashes")
    starts = column.offsets.to_numpy().astype(np.int64)
    words = column.values.to_numpy(zero_copy_only=False)[starts[0]:starts[-1]]
    return darts.regions(*darts.shingles(words, starts - starts[0], SHINGLE))


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE`` words, so that memory stays bounded."""
    for batch in batches:
        offsets = batch.column("hashes").offsets.to_numpy()
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE)) - 1)
            yield batch.slice(start, end - start)
            start = end


def _listed(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def _with_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_slices(batches):
        n = batch.num_rows
        ids, rows = _runs(batch)
        marks = darts.bands(darts.signatures(ids, rows, n, BANDS * ROWS), ROWS)
        filled = np.bincount(rows, minlength=n) > 0
        bands = _listed(marks[filled].ravel().view(np.int64), filled * BANDS, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), batch.column("doc_id"), bands], ["text_key", "doc_id", "bands"])


def _with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_slices(batches):
        ids, rows = _runs(batch)
        runs = _listed((ids & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32),
                       np.bincount(rows, minlength=batch.num_rows), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column("node"), runs], ["node", "runs"])


def _linked_in_block(key: tuple, table: pa.Table) -> pa.Table:
    """Edges ``src, dst`` that join every linked set of texts of one block.

    Texts that are known to belong together may share a ``node``; no edge leads from a node to itself.
    """
    table = table.combine_chunks()
    nodes = table.column("node").to_numpy()
    column = table.column("runs").chunk(0) if table.num_rows else pa.array([], pa.list_(pa.int32()))
    counts = np.diff(column.offsets.to_numpy())
    rows = np.repeat(np.arange(len(nodes)), counts)
    _, places, often = np.unique(column.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = often[places] > 1
    _, places = np.unique(places[shared], return_inverse=True)
    rows = rows[shared]
    common = np.zeros((len(nodes), len(nodes)), np.float32)
    order = np.argsort(places, kind="stable")
    rows, places = rows[order], places[order]
    width = 4096
    for first in range(0, int(places.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(places, [first, first + width])
        holds = np.zeros((len(nodes), width), np.float32)
        holds[rows[a:b], places[a:b] - first] = 1
        common += holds @ holds.T
    linked = common >= SIMILARITY * (counts[:, None] + counts[None, :] - common) - 1e-4
    np.fill_diagonal(linked, True)
    label = np.arange(len(nodes))
    while True:
        lower = np.where(linked, label[None, :], len(nodes)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    joined = nodes != nodes[label]
    return pa.table({"src": nodes[joined], "dst": nodes[label[joined]]})


def _similar(edges: DataFrame, runs: DataFrame) -> DataFrame:
    a, b = runs.select(F.col("node").alias("src"), F.col("runs").alias("a")), \
        runs.select(F.col("node").alias("dst"), F.col("runs").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return edges.join(a, "src").join(b, "dst").where(
        common >= SIMILARITY * (F.size("a") + F.size("b") - common)).select("src", "dst")


def _open_buckets(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """``band, node, label, largest, inside, members`` of the buckets that hold texts of more than
    one class: the text's class, and the label and size of the bucket's largest class."""
    labelled = buckets.join(classes, F.col("node") == F.col("v"), "left").select(
        "band", "node", F.coalesce("label", "node").alias("label"))
    sizes = labelled.groupBy("band", "label").agg(F.count("*").alias("n"))
    several = (sizes.groupBy("band").agg(F.max(F.struct("n", "label")).alias("top"), F.sum("n").alias("members"))
               .where("top.n < members")
               .select("band", F.col("top.label").alias("largest"), F.col("top.n").alias("inside"), "members"))
    return labelled.join(several, "band")


def _compared_in_full(members: DataFrame, runs: DataFrame) -> DataFrame:
    """Edges among the classes of each bucket, found block by block.

    The largest class and the other texts are cut into parts of about ``BLOCK``. A block
    is two parts, at least one of them of other texts; it also compares each part with itself.
    """
    outside = F.ceil((F.col("members") - F.col("inside")) / BLOCK).cast("int")
    parts = outside + F.ceil(F.col("inside") / BLOCK).cast("int")
    settled = F.col("label") == F.col("largest")
    own = F.when(settled, outside + F.pmod(F.xxhash64("node"), parts - outside)).otherwise(
        F.pmod(F.xxhash64("node"), outside)).cast("int")
    met = F.array_remove(F.sequence(F.lit(0), F.when(settled, outside).otherwise(parts) - 1), own)
    dealt = members.select("band", "node", "label", F.explode(F.transform(met, lambda other: F.struct(
        F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))).alias("block"))
    return (dealt.join(runs, "node").select("band", "block.i", "block.j", F.col("label").alias("node"), "runs")
            .groupBy("band", "i", "j").applyInArrow(_linked_in_block, "src long, dst long"))


def near_duplicate_texts(docs: DataFrame) -> DataFrame:
    """``text_key, first_id, label``: each distinct text, the smallest doc_id that
    has it, and a label that near copies share."""
    key = F.md5("text").alias("text_key")
    hashed = docs.select(key, F.col("doc_id").cast("long").alias("doc_id"), word_hashes("text").alias("hashes"))
    texts = cut_lineage(
        hashed.where(F.col("text_key").isNotNull())
        .mapInArrow(_with_bands, "text_key string, doc_id long, bands array<long>")
        .groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()))
    all_buckets = texts.select("node", F.explode("bands").alias("band"))
    leaders = (all_buckets.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n"))
               .where("n > 1").select("band", "leader"))
    buckets = cut_lineage(all_buckets.join(leaders, "band"))
    compared = texts.join(buckets.select("node").distinct(), "node", "left_semi").select("node", "text_key")
    runs = cut_lineage(
        docs.select(key, "text").join(compared, "text_key").select("node", "text")
        .dropDuplicates(["node"]).select("node", word_hashes("text").alias("hashes"))
        .mapInArrow(_with_runs, "node long, runs array<int>"))
    to_leader = buckets.where("node != leader").select(F.col("node").alias("src"), F.col("leader").alias("dst"))
    links = cut_lineage(_similar(to_leader.distinct(), runs))
    classes = connected_components(links)
    rest = cut_lineage(_compared_in_full(_open_buckets(buckets.select("band", "node"), classes), runs).distinct())
    joined = connected_components(rest).select(F.col("v").alias("part"), F.col("label").alias("whole"))
    for done in (buckets, runs, links, rest):
        release(done)
    labelled = texts.join(classes, F.col("node") == F.col("v"), "left").select(
        "text_key", "first_id", F.coalesce("label", "node").alias("label"))
    return labelled.join(joined, F.col("label") == F.col("part"), "left").select(
        "text_key", "first_id", F.coalesce("whole", "label").alias("label"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class: the one of smallest doc_id.

    Null texts stay. Of repeated rows with the same doc_id and text, one stays.
    """
    texts = cut_lineage(near_duplicate_texts(docs))
    kept = texts.groupBy("label").agg(F.min_by("text_key", F.struct(
        F.col("first_id").isNull(), "first_id", "text_key")).alias("kept_key"))
    copies = docs.groupBy(F.md5("text").alias("text_key")).agg(F.count("*").alias("copies"))
    fate = (texts.join(kept, "label").join(copies, "text_key")
            .where("copies > 1 or text_key != kept_key")
            .select("text_key", "first_id", (F.col("text_key") == F.col("kept_key")).alias("stays")))
    rows = docs.where(docs["text"].isNotNull()).select(
        F.md5("text").alias("key"), F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    # Texts move once: rows are met and repeated ones dropped by the same key.
    kept_rows = rows.join(fate, F.col("key") == F.col("text_key"), "left").where(
        F.col("text_key").isNull() | F.col("stays") & F.col("row.doc_id").eqNullSafe(F.col("first_id")))
    return docs.where(docs["text"].isNull()).unionByName(
        kept_rows.groupBy("key").agg(F.first("row").alias("row")).select("row.*"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = cut_lineage(near_duplicate_texts(docs))
    ids = texts.groupBy("label").agg(F.min("first_id").alias("class_id"), F.count("*").alias("texts"))
    keyed = texts.join(ids, "label").select("text_key", "class_id", "texts")
    return docs.select("doc_id", F.md5("text").alias("key")).join(
        keyed, F.col("key") == F.col("text_key"), "left").select(
        "doc_id", F.when(F.col("texts") > 1, F.col("class_id")).otherwise(
            F.coalesce("class_id", "doc_id")).alias("class_id"),
        F.coalesce("texts", F.lit(1)).alias("n_texts"))
