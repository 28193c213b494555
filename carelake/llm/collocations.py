"""Phrases whose words occur together more often than apart.

Phrases grow level by level from symbols, at first the frequent words. Each
level counts neighbouring symbols; a frequent pair becomes a symbol of the next
level, which stands for a phrase of one word more. A phrase can only be
frequent if both symbols are, so rare words end a run and nothing frequent is
missed.

Inside a task, pairs are counted by direct addressing: the most frequent
symbols are ranked, and the square of their ranks is split into tiles. A tile
that receives many pairs is a dense array filled by ``bincount``. Pairs in thin
tiles, or with an unranked symbol, are sorted and counted as coordinates.
Only these partial counts are shuffled, each under one hash. They carry the
number of the stored file that a pair was met in, so that the two symbols of each
of the few frequent pairs are afterwards looked up in one file only.

Symbols are 64-bit hashes of a language and its words, so no vocabulary is
sent to the tasks; what they receive has a fixed size: the ranked symbols, and a
bit table that tells most rare symbols. Rare symbols that pass it by chance
cost work but change no result. Two of a million frequent phrases share a hash
with a chance of about 1 in 40 million.

Null languages count as ``und``, null texts are empty, repeated rows count as
often as they occur, and an empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.words import lower_ascii
from carelake.session import cut_lineage, release

PIECE_ENDS, WORD_GAPS = r"[.,;:!?\x0A-\x0D]", r"[\x20\x09]+"
LEAST_COUNT, LONGEST_PHRASE, BEST = 100, 5, 2000
#: Ranks on each side of a tile, tiles on each side of the square, pairs that make a tile dense.
TILE, TILES, DENSE_FROM = 512, 4, 4096
#: Bits of the table of frequent symbols, and pairs that a task collects before it sorts them.
TABLE_BITS, SORTED_AT_ONCE = 1 << 25, 1_000_000
#: Stored runs that a task works on together; each comes from up to 10,000 pieces of text.
RUNS_AT_ONCE = 16
_COUNTS = ["symbol", "n"]


def _pair_symbols(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of symbols; the order matters."""
    h = left.view("uint64") * np.uint64(0x9E3779B97F4A7C15) + (right.view("uint64") ^ np.uint64(0xD6E8FEB86659FD93))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return (h ^ (h >> np.uint64(31))).view("int64")


class PairCounter:
    """Counts pairs of symbols in dense tiles where many fall, else by sorting."""

    def __init__(self, ranked: np.ndarray, dense_from: int = DENSE_FROM) -> None:
        self.ranked = ranked  # most frequent first
        self._dense_from = dense_from
        self._order = np.argsort(ranked)
        self._sorted = ranked[self._order]
        self._dense: dict[int, np.ndarray] = {}
        self._thin: list[np.ndarray] = []
        self._waiting = 0

    def _ranks(self, symbols: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._sorted, symbols)
        at[at == len(self._sorted)] = 0
        return np.where(self._sorted[at] == symbols, self._order[at], TILE * TILES)

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        if not len(left):
            return
        a, b = self._ranks(left), self._ranks(right)
        side = TILES + 1
        tile = a // TILE * side + b // TILE
        thin = np.ones(len(left), dtype=bool)
        for t, n in enumerate(np.bincount(tile)):
            if max(divmod(t, side)) < TILES and (t in self._dense or n >= self._dense_from):
                inside = tile == t
                cells = np.bincount(a[inside] % TILE * TILE + b[inside] % TILE, minlength=TILE * TILE)
                self._dense[t] = self._dense[t] + cells if t in self._dense else cells
                thin &= ~inside
        self._thin.append(_pair_symbols(left[thin], right[thin]))
        self._waiting += int(thin.sum())
        if self._waiting >= SORTED_AT_ONCE:
            yield self._count_thin()

    def _count_thin(self) -> pa.RecordBatch:
        symbols, n = np.unique(np.concatenate(self._thin), return_counts=True)
        self._thin, self._waiting = [], 0
        return pa.RecordBatch.from_arrays([symbols, n], _COUNTS)

    def finish(self) -> Iterator[pa.RecordBatch]:
        if self._thin:
            yield self._count_thin()
        for t, cells in self._dense.items():
            row, column = divmod(t, TILES + 1)
            used = np.flatnonzero(cells)
            left = self.ranked[row * TILE + used // TILE]
            right = self.ranked[column * TILE + used % TILE]
            yield pa.RecordBatch.from_arrays([_pair_symbols(left, right), cells[used]], _COUNTS)


def _in_table(table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    bit = symbols & (TABLE_BITS - 1)
    return (table[bit >> 3] >> (bit & 7).astype("uint8") & 1).astype(bool)


def frequent_runs(words: DataFrame, table: np.ndarray) -> DataFrame:
    """The word hashes ``words.words`` without rare ones. Rows are joined to long ones; a 0
    stands wherever words don't follow each other."""
    shared = SparkSession.active().sparkContext.broadcast(table)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(0).offsets.to_numpy())
            symbols = batch.column(0).flatten().to_numpy()
            at = np.arange(len(symbols)) + np.repeat(np.arange(len(lengths)), lengths)
            kept = _in_table(shared.value, symbols)
            symbols, at = symbols[kept], at[kept]
            run = np.append(np.insert(symbols, np.flatnonzero(np.diff(at) > 1) + 1, 0), 0)
            yield pa.RecordBatch.from_arrays([pa.array([run], pa.list_(pa.int64()))], names=["symbols"])

    return words.select("words").mapInArrow(keep, "symbols array<long>")


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The runs of all batches with the number of their file, a few at a time, as a batch
    may hold a task's whole input."""
    for batch in batches:
        files = batch.column("file").to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(files)) + 1), len(files)]):
            for i in range(start, end, RUNS_AT_ONCE):
                yield int(files[start]), batch.column("symbols").slice(i, min(RUNS_AT_ONCE, end - i))


def _neighbours(runs: pa.Array, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Left and right symbols of all pairs at the level that ``tables`` lead to."""
    symbols = runs.flatten().to_numpy()
    at = np.flatnonzero(symbols)
    symbols = symbols[at]
    for table in tables:
        follows = np.flatnonzero(np.diff(at) == 1)
        symbols, at = _pair_symbols(symbols[follows], symbols[follows + 1]), at[follows]
        kept = _in_table(table, symbols)
        symbols, at = symbols[kept], at[kept]
    follows = np.flatnonzero(np.diff(at) == 1)
    return symbols[follows], symbols[follows + 1]


def count_pairs(runs: DataFrame, tables: list[np.ndarray], ranked: np.ndarray) -> DataFrame:
    """``symbol, n, file``: how often each pair of neighbouring symbols occurs, as partial counts by file."""
    shared = SparkSession.active().sparkContext.broadcast((tables, ranked))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, ranked = shared.value
        for file, portions in groupby(_portions(batches), itemgetter(0)):
            counter = PairCounter(ranked)
            counted = (c for _, portion in portions for c in counter.add(*_neighbours(portion, tables)))
            for counts in chain(counted, counter.finish()):
                yield counts.append_column("file", pa.array(np.full(counts.num_rows, file, "int32")))

    return runs.mapInArrow(count, "symbol long, n long, file int")


def pair_parts(runs: DataFrame, tables: list[np.ndarray], named: np.ndarray) -> DataFrame:
    """``symbol, left, right`` of the pairs that the last of ``tables`` lets pass, each from
    the file that the bit table ``named`` holds for it."""
    shared = SparkSession.active().sparkContext.broadcast((tables, named))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, named = shared.value
        reported = np.empty(0, dtype="int64")  # each task names a pair once
        for file, portion in _portions(batches):
            left, right = _neighbours(portion, tables[:-1])
            symbols = _pair_symbols(left, right)
            wanted = np.flatnonzero(_in_table(named, symbols ^ file))
            symbols, first = np.unique(symbols[wanted], return_index=True)
            fresh = _in_table(tables[-1], symbols) & ~np.isin(symbols, reported, assume_unique=True)
            symbols, first = symbols[fresh], wanted[first[fresh]]
            reported = np.concatenate([reported, symbols])
            yield pa.RecordBatch.from_arrays([symbols, left[first], right[first]], ["symbol", "left", "right"])

    return runs.mapInArrow(parts, "symbol long, left long, right long").distinct()


def _bit_table(frequent: DataFrame) -> np.ndarray:
    """Bit table of the symbols; its size does not depend on their number."""
    place = F.col("symbol").bitwiseAND(TABLE_BITS - 1) + 1
    blocks = frequent.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, dtype="uint8")
    for row in blocks.collect():  # at most 1,024 blocks of 4 KB
        bits = np.frombuffer(row.bits, dtype="uint8")
        table[(row.block - 1) * len(bits):row.block * len(bits)] = bits
    return table


def _ranked_symbols(frequent: DataFrame) -> np.ndarray:
    rows = frequent.orderBy(F.desc("n"), "symbol").limit(TILE * TILES).select("symbol").collect()
    return np.array([r.symbol for r in rows], dtype="int64")


def phrase_counts(docs: DataFrame, *, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE
                  ) -> tuple[DataFrame, list[DataFrame]]:
    """``lang, total`` (all words), and for each length from 1 to ``longest`` the frequent
    phrases: ``lang, symbol, left, right, n, words`` with ``starts`` and ``ends``, the
    counts of their first and last 1, 2, ... words."""
    pieces = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                         F.explode(F.split(lower_ascii("text"), PIECE_ENDS)).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", WORD_GAPS), "").alias("words"))
    counts = cut_lineage(words.select("lang", F.explode("words").alias("word"))
                         .groupBy("lang", "word").agg(F.count("*").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    none = F.lit(None).cast("long")
    levels = [cut_lineage(counts.where(F.col("n") >= least).select(
        "lang", F.xxhash64("lang", "word").alias("symbol"), none.alias("left"), none.alias("right"), "n",
        F.array("word").alias("words"), F.array("n").alias("starts"), F.array("n").alias("ends")))]
    # No filter on the number of words here: Spark would split every piece twice for it.
    hashes = words.select(F.transform("words", lambda w: F.xxhash64("lang", w)).alias("words"))
    runs = cut_lineage(frequent_runs(hashes, _bit_table(levels[0])).withColumn("file", F.spark_partition_id()))
    tables: list[np.ndarray] = []
    while len(levels) < longest:
        shorter = levels[-1]
        frequent = cut_lineage(count_pairs(runs, tables, _ranked_symbols(shorter))
                               .groupBy("symbol").agg(F.sum("n").alias("n"), F.min("file").alias("file"))
                               .where(F.col("n") >= least))
        tables.append(_bit_table(frequent))
        named = _bit_table(frequent.select(F.col("symbol").bitwiseXOR(F.col("file").cast("long")).alias("symbol")))
        pairs = frequent.join(pair_parts(runs, tables, named), "symbol")
        levels.append(cut_lineage(
            pairs.alias("p").join(shorter.alias("l"), F.col("p.left") == F.col("l.symbol"))
            .join(shorter.alias("r"), F.col("p.right") == F.col("r.symbol")).select(
                "l.lang", "p.symbol", "p.left", "p.right", "p.n",
                F.concat("l.words", F.slice("r.words", -1, 1)).alias("words"),
                F.concat("l.starts", F.array("p.n")).alias("starts"),
                F.concat("r.ends", F.array("p.n")).alias("ends"))))
    release(runs)
    return totals, levels


def _weakest_cut() -> Column:
    """The cut of a phrase in two at which its words hold together least, with its score."""
    def wide(c: Column | str) -> Column:  # products of three counts pass 64 bits
        return (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")

    def cut(k: Column) -> Column:
        first, rest = F.get("starts", k - 1), F.get("ends", F.size("words") - k - 1)
        score = F.call_function("div", wide("n") * wide("total") * 1000, wide(first) * wide(rest))
        return F.struct(score.alias("score"), k.alias("k"), first.alias("l"), rest.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut))


def collocations(docs: DataFrame, *, least: int = LEAST_COUNT, longest: int = LONGEST_PHRASE,
                 best: int = BEST) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language.

    A phrase scores 1000 times its count, relative to what its two parts would
    give by chance, at its weakest cut. Phrases that never occur outside a
    longer frequent phrase are left out.
    """
    totals, levels = phrase_counts(docs, least=least, longest=longest)
    kept = []
    for phrases, longer in zip(levels[1:], [*levels[2:], None]):
        if longer is not None:
            # A longer phrase with the same count implies one that is longer by one word.
            around = longer.select(F.explode(F.array("left", "right")).alias("symbol"), "n").distinct()
            phrases = phrases.join(around, ["symbol", "n"], "left_anti")
        kept.append(phrases.select("lang", "n", "words", "starts", "ends"))
    scored = (reduce(DataFrame.unionByName, kept).join(totals, "lang").withColumn("cut", _weakest_cut())
              .select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r",
                      F.col("total").alias("n"), "cut.score", F.spark_partition_id().alias("part")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task sorts all phrases of a language.
    leading = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    return (leading.where(F.col("rank") <= best)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= best).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
