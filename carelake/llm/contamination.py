"""Find benchmark passages in documents by winnowed fingerprints.

A window is ``WINDOW`` consecutive words of a benchmark item; an item with
fewer words is one window. Both sides are cut into overlapping grams, each
gram is hashed, and of every window only the least hash is kept. Two texts
that share a window therefore keep the same gram inside it, at the same place,
so joining the kept grams finds every shared window. A hit is then extended
word by word on both sides to tell true windows from grams shared by chance.

Documents are read once. Before anything is shuffled, their grams are tested
against a bit table of the benchmark's kept grams. The table has a fixed size,
whatever the size of the benchmark; grams that pass it by chance fail the join.

Null and empty texts, and texts without a word, hold no window and are never
hit. Items without an id count as hits but are not listed. Repeated rows give
repeated results. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.words import word_hashes
from carelake.session import cut_lineage

WINDOW = 13
GRAM = 7
#: Words (of 64 bits) in the bit table of benchmark grams.
TABLE_WORDS = 1 << 14


def _length(window: int) -> int:
    return GRAM if window == WINDOW else window


def _gram(at: Column | str, length: int) -> Column:
    """Hash of the ``length`` words from place ``at`` (from 0); null past the end."""
    at = F.col(at) if isinstance(at, str) else at
    words = (F.get("hashes", at + i) for i in range(length))
    return F.when(at + length <= F.size("hashes"), F.xxhash64(*words))


def _is_least(length: int, window: int) -> Column:
    """True if the gram at ``at`` has the least hash of any window around it."""
    span = window - length + 1
    if span == 1:
        return F.lit(True)
    low = F.greatest(F.lit(0), F.col("at") - span + 1)
    last = F.least(F.col("at"), F.size("hashes") - window)
    near = F.transform(F.sequence(low, last + span - 1), lambda i: _gram(i, length))
    return F.when(low <= last, F.exists(
        F.sequence(F.lit(1), last - low + 1),
        lambda j: F.array_min(F.slice(near, j, span)) == _gram("at", length))).otherwise(False)


def _in_table(table: Column, gram: Column) -> Column:
    bits = F.get(table, gram.bitwiseAND(TABLE_WORDS - 1).cast("int"))
    place = F.shiftrightunsigned(gram, 14).bitwiseAND(63).cast("int")
    return F.call_function("getbit", bits, place) == 1


def _around(length: int, window: int) -> list[Column]:
    """The words around the gram at ``at`` that a window can reach: ``left`` (nearest first), ``right``."""
    reach = F.lit(window - length)
    before = F.slice("hashes", F.greatest(F.lit(1), F.col("at") + 1 - reach), F.least(F.col("at"), reach))
    return [F.reverse(before).alias("left"), F.slice("hashes", F.col("at") + length + 1, reach).alias("right")]


def _bit_table(fingerprints: DataFrame) -> Column:
    """The fixed-size bit table of all kept grams, as a scalar subquery."""
    slot = F.col("gram").bitwiseAND(TABLE_WORDS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"),
                          F.shiftrightunsigned("gram", 14).bitwiseAND(63).cast("int"))
    filled = fingerprints.groupBy(slot.alias("slot")).agg(F.bit_or(bit).alias("bits"))
    slots = fingerprints.sparkSession.range(TABLE_WORDS).select(F.col("id").alias("slot"))
    rows = slots.join(filled, "slot", "left").select("slot", F.coalesce("bits", F.lit(0)).alias("bits"))
    return rows.agg(F.transform(F.array_sort(F.collect_list(F.struct("slot", "bits"))),
                                lambda s: s["bits"]).alias("table")).scalar()


def _agreeing(a: str, b: str, reach: int) -> Column:
    """How many leading words two contexts have in common."""
    if not reach:
        return F.lit(0)
    differs = F.filter(F.sequence(F.lit(0), F.lit(reach - 1)), lambda i: ~F.coalesce(
        F.get(a, i) == F.get(b, i), F.lit(False)))
    return F.coalesce(F.array_min(differs), F.lit(reach))


def _item_fingerprints(items: DataFrame) -> dict[int, DataFrame]:
    """Kept grams of the items by window length: ``WINDOW``, and each length of shorter items."""
    words = cut_lineage(items.select(F.col("item_id").cast("string").alias("item"),
                                     word_hashes("text").alias("hashes")))
    count = F.size("hashes")
    short = words.select(count).where(count.between(1, WINDOW - 1)).distinct().collect()  # < WINDOW rows
    prints = {}
    for window in [WINDOW, *sorted(r[0] for r in short)]:
        length = _length(window)
        grams = (words.where(count >= WINDOW if window == WINDOW else count == window)
                 .select("item", "hashes", F.posexplode("hashes").alias("at", "word"))
                 .where(F.col("at") + length <= count))
        prints[window] = cut_lineage(
            grams.where(_is_least(length, window))
            .select("item", _gram("at", length).alias("gram"), *_around(length, window)))
    return prints


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, items, text_key`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a window of ``items``;
    ``items`` lists, as sorted strings, the ids whose windows occur.
    ``text_key`` identifies the text.
    """
    prints = _item_fingerprints(items)
    words = docs.select("doc_id", F.md5("text").alias("text_key"), word_hashes("text").alias("hashes"),
                        F.monotonically_increasing_id().alias("row"))
    places = words.select("*", F.posexplode_outer("hashes").alias("at", "word"))
    # The first place of each text stays in any case and carries what is known of the document.
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    passes = {w: F.coalesce(_in_table(_bit_table(rows), _gram("at", _length(w))), F.lit(False))
              for w, rows in prints.items()}
    # Whether a gram is the least of a window is stored, not filtered on: as a filter it would
    # be merged with this one, which would then copy a text's words for every place.
    spine = cut_lineage(places.where(reduce(Column.__or__, passes.values(), first)).select(
        "row", "at", first.alias("first"), *(F.when(first, F.col(c)).alias(c) for c in ("doc_id", "text_key")),
        F.size("hashes").cast("long").alias("n_words"), _is_least(GRAM, WINDOW).alias("least"),
        *_around(GRAM, WINDOW), *(_gram("at", _length(w)).alias(f"gram_{w}") for w in prints)))

    hits = None
    for window, rows in prints.items():
        length = _length(window)
        reach = window - length
        chosen = spine.where("least") if window == WINDOW else spine
        pairs = (chosen.alias("d").join(rows.alias("i"), F.col(f"d.gram_{window}") == F.col("i.gram"))
                 .select("row", "item", "at", _agreeing("d.left", "i.left", reach).alias("before"),
                         _agreeing("d.right", "i.right", reach).alias("after")))
        whole = pairs.where(F.col("before") + F.col("after") + length >= window).select(
            "row", "item", (F.col("at") - F.col("before")).alias("start"),
            (F.col("at") + F.col("after") + length - 1).alias("end"))
        hits = whole if hits is None else hits.unionByName(whole)
    places = F.flatten(F.transform(F.collect_set(F.struct("start", "end")),
                                   lambda s: F.sequence(s["start"], s["end"])))
    by_row = hits.groupBy("row").agg(F.size(F.array_distinct(places)).cast("long").alias("n_hit"),
                                     F.sort_array(F.collect_set("item")).alias("items"))
    return spine.where("first").join(by_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key")


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those of which a twentieth or more is benchmark text."""
    bad = contamination(docs, items).where(_contaminated()).select("text_key").distinct()
    return docs.join(bad, F.md5(docs["text"]) == bad["text_key"], "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document, the items they come from (as a digest
    of their sorted ids), and whether the document counts as contaminated."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        _contaminated().alias("contaminated"))
