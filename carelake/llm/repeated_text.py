"""Remove byte strings that occur earlier in the corpus.

All strings of ``LENGTH`` bytes are ordered as a suffix array limited to that
depth would order them, but only as far as needed to find equal ones. Each
pass deals strings by one more digit, the most significant first, and drops
those that are alone in their group:

1. The first digit is the least hash of the 32-byte grams inside the string.
   Neighbouring strings mostly share it, so a whole stretch of strings is dealt
   as one row.
2. The second digit is the content of the stretch. Stretches that agree in it
   hold equal strings throughout; all but the first are removed.
3. Stretches that share the first digit and differ in the second, as at the
   edges of a copied passage, are cut in four by where the least gram lies in
   the string. The third digit of a part is the ``CORE`` bytes that all of its
   strings have in common.
4. Parts that share the third digit are split into single strings, dealt by a
   hash of all their bytes.

What remains in a group after the last digit are exactly the repeated strings.
The earliest by doc_id, then by place, is kept. Null and empty texts have no
bytes. A null doc_id comes last; texts with equal doc_id are ordered by a hash
of the text; rows repeated in full are one document and share one result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.darts import mix
from carelake.session import cut_lineage

LENGTH = 100
GRAM = 32
#: Strings are told apart by the place of their least gram, in PARTS steps of STEP bytes.
PARTS = 4
STEP = (LENGTH - GRAM) // PARTS
CORE = LENGTH - STEP
#: Bits of a part's third digit, and of the least gram's place in its stretch.
CORE_BITS, PLACE_BITS = 14, 7
#: Instead of third digits: the stretch is always split; it repeats earlier strings of its own text.
SPLIT, REPEATED = -1, -2
#: Stands for a missing doc_id, after all others.
NO_ID = 2**63 - 1


def _doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` over every window of ``width`` values, by doubling."""
    n = 1
    while 2 * n <= width:
        values = join(values[:-n], values[n:])
        n *= 2
    rest = width - n
    return join(values[:-rest], values[rest:]) if rest else values


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    b = (b ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + b


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` neighbouring bytes."""
    return _doubled(data.astype(np.uint64) + np.uint64(1), length, _joined)


def _least_places(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    # Place of the first least gram in the strings at ``starts``, in slices of bounded size.
    windows = np.lib.stride_tricks.sliding_window_view(grams, LENGTH - GRAM + 1)
    slices = [windows[starts[i:i + 50_000]].argmin(axis=1) for i in range(0, len(starts), 50_000)]
    return np.concatenate(slices)


def _cores(grams: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    # The third digits of the parts around each anchor. Three grams cover a core. Where the text
    # ends within a core, no string of that part exists, and any value will do.
    packed = np.zeros(len(anchors), np.uint64)
    for part in range(PARTS):
        core = np.zeros(len(anchors), np.uint64)
        for step in (0, (CORE - GRAM) // 2, CORE - GRAM):
            core = mix(core ^ grams[np.clip(anchors - part * STEP + step, 0, len(grams) - 1)], part)
        packed = (packed << np.uint64(CORE_BITS)) | (core >> np.uint64(64 - CORE_BITS))
    return packed


def _without_own_repeats(data: np.ndarray, start: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Cut a stretch into runs of strings that are new in it and runs that are not.
    hashes = string_hashes(data[start:start + size + LENGTH - 1], LENGTH)
    again = np.ones(size, bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    edges = np.concatenate([[0], np.flatnonzero(again[1:] != again[:-1]) + 1])
    return start + edges, np.diff(np.append(edges, size)), again[edges]


def stretches(data: np.ndarray) -> dict[str, np.ndarray]:
    """Neighbouring strings that share a first digit, with their further digits."""
    grams = string_hashes(data, GRAM)
    least = _doubled(grams, LENGTH - GRAM + 1, np.minimum)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    sizes = np.diff(np.append(starts, len(least)))
    places = _least_places(grams, starts)
    cores = ((_cores(grams, starts + places) << np.uint64(PLACE_BITS)) | places.astype(np.uint64)).view(np.int64)
    # Where the least gram occurs again, as in a row of dashes, strings of one stretch can be equal.
    several = places < sizes - 1
    if several.any():
        runs = [_without_own_repeats(data, starts[i], sizes[i]) for i in np.flatnonzero(several)]
        kinds = np.where(np.concatenate([r[2] for r in runs]), REPEATED, SPLIT)
        starts = np.concatenate([starts[~several], *[r[0] for r in runs]])
        sizes = np.concatenate([sizes[~several], *[r[1] for r in runs]])
        cores = np.concatenate([cores[~several], kinds])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams))])
    content = sums[starts + sizes + LENGTH - GRAM] - sums[starts]
    content = mix(content ^ mix(grams[starts], 1) ^ sizes.astype(np.uint64), 2)
    # Repeats are settled; a digit of their own keeps them out of the others' groups.
    digit = np.where(cores == REPEATED, mix(content ^ starts.astype(np.uint64), 3), least[starts])
    return {"digit": digit.view(np.int64), "content": content.view(np.int64), "cores": cores,
            "start": starts.astype(np.int32), "size": sizes.astype(np.int32)}


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _stretch_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for first in range(0, len(rows), 500):
            parts = []
            for doc, salt, text in rows.iloc[first:first + 500].itertuples(index=False):
                data = _bytes(text)
                if len(data) >= LENGTH:
                    parts.append(pd.DataFrame({**stretches(data), "doc": doc, "salt": salt}))
            if parts:
                yield pd.concat(parts)


def _string_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for doc, salt, text, spans in rows.itertuples(index=False):
            hashes = string_hashes(_bytes(text), LENGTH)
            places = np.concatenate([np.arange(s["start"], s["start"] + s["size"]) for s in spans])
            yield pd.DataFrame({"digit": hashes[places].view(np.int64), "doc": doc, "salt": salt,
                                "start": places.astype(np.int32)})


def _results(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for doc_id, text, spans in rows.itertuples(index=False):
            data = _bytes(text)
            edges = np.zeros(len(data) + 1, np.int32)
            if spans is not None:
                starts = np.array([s["start"] for s in spans])
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + np.array([s["size"] for s in spans]) + LENGTH - 1, -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
            kept = data[~gone].tobytes()
            out.append((doc_id, len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
        frame = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        yield frame.astype({"doc_id": "Int64"})


def _place() -> Column:
    return F.struct("doc", "salt", "start")


def _parts() -> Column:
    # A stretch as (part, third digit, start, size): whole if it is settled or always split.
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("core"), "start", "size"))
    anchor = F.col("start") + F.col("cores").bitwiseAND(2**PLACE_BITS - 1).cast("int")
    parts = []
    for part in range(PARTS):
        shift = PLACE_BITS + CORE_BITS * (PARTS - 1 - part)
        furthest = LENGTH - GRAM if part == PARTS - 1 else (part + 1) * STEP - 1
        start = F.greatest("start", anchor - furthest)
        end = F.least(F.col("start") + F.col("size"), anchor - part * STEP + 1)
        parts.append(F.struct(F.lit(part).alias("part"),
                              F.shiftright("cores", shift).bitwiseAND(2**CORE_BITS - 1).alias("core"),
                              start.alias("start"), (end - start).alias("size")))
    return F.when(F.col("later") | F.col("always"), whole).otherwise(
        F.filter(F.array(*parts), lambda p: p["size"] > 0))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc, salt, start, size``: stretches of strings that also start earlier."""
    rows = (docs.mapInPandas(_stretch_rows, "digit long, content long, cores long, doc long, salt int, "
                                            "start int, size int")
            .repartition("digit"))
    same_digit = Window.partitionBy("digit")
    shared = (rows.withColumns({"n": F.count("*").over(same_digit), "low": F.min("content").over(same_digit),
                                "high": F.max("content").over(same_digit),
                                "always": F.min("cores").over(same_digit) < 0})
              .where((F.col("n") > 1) | (F.col("cores") == REPEATED)))
    first = F.min(_place()).over(Window.partitionBy("digit", "content"))
    same_core = Window.partitionBy("digit", "part", "core")
    dealt = cut_lineage(shared.withColumn("later", (F.col("cores") == REPEATED) | (_place() > first))
                        .where("later or low != high")
                        .select("digit", "doc", "salt", "later", F.inline(_parts()))
                        .withColumn("n", F.count("*").over(same_core)).where("part < 0 or n > 1")
                        .select("doc", "salt", "start", "size", "later"))
    edges = (dealt.where("not later").groupBy("doc", "salt")
             .agg(F.collect_list(F.struct("start", "size")).alias("spans")))
    strings = (docs.join(edges, ["doc", "salt"]).select("doc", "salt", "text", "spans")
               .mapInPandas(_string_rows, "digit long, doc long, salt int, start int"))
    later = strings.withColumn("later", _place() > F.min(_place()).over(same_digit)).where("later")
    return dealt.where("later").drop("later").unionByName(
        later.select("doc", "salt", "start", F.lit(1).alias("size")))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row (``doc_id, text``)."""
    # Both joins with the texts read the same columns, so their shuffle is done once.
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
                        F.hash("text").alias("salt"), "text")
    spans = repeated_spans(keyed).groupBy("doc", "salt").agg(
        F.collect_set(F.struct("start", "size")).alias("spans"))
    return (keyed.join(spans, ["doc", "salt"], "left")
            .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text", "spans")
            .mapInPandas(_results, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                   "kept_sha256 string, kept binary"))


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return remove_repeated(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("kept")
