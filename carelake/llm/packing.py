"""Pack tokenised documents into sequences of one fixed window, without padding.

Documents are cut into whole windows and one shorter rest each. Rests are put
together by their lengths alone, so the plan is made from a histogram that has
at most one entry per length, whatever the size of the corpus:

1. enumerate the combinations of up to three lengths that fill a window;
2. find how often to repeat each by non-negative least squares against the
   histogram, and round;
3. fill further windows greedily with what is left; lay out the remainder in a
   row and cut it at every window. The last, unfilled window is split into
   sequences whose lengths are powers of two, which need no padding either.

A rest finds its place from its number among the rests of equal length. These
numbers are given inside each task and raised by the counts of earlier tasks,
so no task ever holds all rests of one length.

Null and empty texts consist of the end token alone. Repeated rows are packed
as often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage

WINDOW = 2048
END_TOKEN = 1
#: File with the ranks of the tokenizer's byte strings, and its split pattern.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Rounds of the least squares solver, and pieces per batch of rows.
SOLVER_ROUNDS, BATCH_PIECES = 300, 2048
_RANK_BITS = 44

_TOKENS = "part int, nth long, doc_id long, start long, length long, doc_tokens long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def load_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer; special tokens in a text are ordinary text."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), schema)],
                                      schema=schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def token_windows(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """Tokens of all documents (``ids``: little-endian 32-bit), cut into windows.

    ``nth`` numbers the pieces of equal length within the task ``part`` from 0.
    The result must be stored before use, as another run may number otherwise.
    """
    schema = _arrow_schema(_TOKENS)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = load_tokenizer(ranks).encode_ordinary, TaskContext.get().partitionId()
        seen, rows = [0] * (window + 1), []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_TOKEN], dtype="<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window]
                    n = len(piece)
                    rows.append((part, seen[n], doc_id.as_py(), start, n, len(ids), piece.tobytes()))
                    seen[n] += 1
                    if len(rows) == BATCH_PIECES:
                        yield _batch(rows, schema)
                        rows = []
        if rows:
            yield _batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenize, _TOKENS)


def window_fillings(histogram: np.ndarray) -> np.ndarray:
    """All combinations of up to three lengths of ``histogram`` that add up to its last
    length, as rows in falling order; 0 stands for no further piece."""
    window = len(histogram) - 1
    present = histogram > 0
    present[0] = True
    found = []
    for least in np.flatnonzero(present[:window // 3 + 1]):
        middle = np.arange(least, (window - least) // 2 + 1)
        most = window - least - middle
        fits = present[middle] & present[most]
        found.append(np.stack([most[fits], middle[fits], np.full(fits.sum(), least)], axis=1))
    return np.concatenate(found)


def repeat_counts(fillings: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to repeat each filling: non-negative least squares against the histogram.

    Projected gradient steps with momentum. Two lengths of a filling determine
    the third, so the equations are well conditioned and few rounds suffice.
    """
    size, depth = len(histogram), fillings.shape[1]
    used = np.bincount(fillings.ravel(), minlength=size)
    used[0] = 0
    counts = ahead = np.zeros(len(fillings))
    pace = 1.0
    for _ in range(SOLVER_ROUNDS):
        missing = histogram - np.bincount(fillings.ravel(), np.repeat(ahead, depth), size)
        missing[0] = 0
        following = np.maximum(0, ahead + missing[fillings].sum(axis=1) / (depth * max(1, used.max())))
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = following + (pace - 1) / next_pace * (following - counts)
        counts, pace = following, next_pace
    return counts


@dataclass
class PackingPlan:
    """Where the pieces of each length go. Entry i holds for pieces from ``keys[i]`` on, a
    key being length and number: they open ``sequences[i]`` and the following ones at
    ``offsets[i]``, or, where ``sequences[i]`` is -1, lie in a row from ``offsets[i]`` on."""

    keys: np.ndarray
    sequences: np.ndarray
    offsets: np.ndarray
    #: First sequence of the row of left-over pieces, and the places at which it is cut.
    first_cut: int
    row_length: int
    window: int

    def row_pieces(self, place: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """``(skipped, length, sequence, offset)`` of each part of a left-over piece."""
        whole, skipped = self.row_length // self.window, 0
        while skipped < length:
            at = place + skipped
            sequence, start, size = at // self.window, at // self.window * self.window, self.window
            if sequence == whole:  # the unfilled window: largest power of two first
                size = 1 << (self.row_length - start).bit_length() - 1
                while at >= start + size:
                    sequence, start = sequence + 1, start + size
                    size = 1 << (self.row_length - start).bit_length() - 1
            n = min(length - skipped, start + size - at)
            yield skipped, n, self.first_cut + sequence, at - start
            skipped += n


def plan_packing(histogram: np.ndarray) -> PackingPlan:
    """Plan from the number of pieces of each length, 0 to the window."""
    window = len(histogram) - 1
    left = [int(n) for n in histogram]
    left[0] = 0
    taken, entries, sequence = [0] * (window + 1), [], 0
    fillings = window_fillings(histogram)
    counts = repeat_counts(fillings, histogram)
    order = [(fillings[i].tolist(), int(round(counts[i])) or 1) for i in np.argsort(-counts, kind="stable")]
    for greedy in (False, True):
        for lengths, wanted in order:
            pieces = [n for n in lengths if n]
            times = min(left[n] // pieces.count(n) for n in pieces)
            times = times if greedy else min(times, wanted)
            if times:
                offset = 0
                for n in pieces:
                    entries.append((n << _RANK_BITS | taken[n], sequence, offset))
                    taken[n] += times
                    left[n] -= times
                    offset += n
                sequence += times
    place = 0
    for n in range(window, 0, -1):
        entries.append((n << _RANK_BITS | taken[n], -1, place))
        place += n * left[n]
    keys, sequences, offsets = np.array(sorted(entries), dtype="int64").T
    return PackingPlan(keys, sequences, offsets, sequence, place, window)


def _place(batch: pa.RecordBatch, plan: PackingPlan) -> Iterator[tuple]:
    column = {name: batch.column(name) for name in batch.schema.names}
    length, number = (column[c].to_numpy() for c in ("length", "number"))
    key = length << _RANK_BITS | number
    entry = np.searchsorted(plan.keys, key, side="right") - 1
    after = key - plan.keys[entry]
    sequences, offsets = plan.sequences[entry], plan.offsets[entry]
    for doc_id, start, n, total, ids, sequence, offset, k in zip(
            column["doc_id"].to_pylist(), column["start"].to_pylist(), length.tolist(),
            column["doc_tokens"].to_pylist(), column["ids"], sequences.tolist(), offsets.tolist(), after.tolist()):
        ids = ids.as_py()
        if sequence >= 0:
            yield doc_id, start, n, total, sequence + k, offset, ids
            continue
        for skipped, size, own, at in plan.row_pieces(offset + k * n, n):
            yield doc_id, start + skipped, size, total, own, at, ids[4 * skipped:4 * (skipped + size)]


def pack_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their tokens and their places in the packed sequences:
    ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``."""
    tokens = cut_lineage(token_windows(docs, ranks, window))
    counts = cut_lineage(tokens.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = np.zeros(window + 1, dtype="int64")
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # one row per length
        histogram[row.length] = row.n
    plan = SparkSession.active().sparkContext.broadcast(plan_packing(histogram))
    earlier = counts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("earlier"))
    schema = _arrow_schema(_PIECES)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, BATCH_PIECES):
                yield _batch(list(_place(batch.slice(i, BATCH_PIECES), plan.value)), schema)

    numbered = tokens.join(earlier, ["length", "part"]).select(
        "doc_id", "start", "length", "doc_tokens", "ids", (F.col("earlier") + F.col("nth")).alias("number"))
    return numbered.mapInArrow(place, _PIECES)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in the packed sequences, with a checksum of its tokens.

    ``tokenizer_dir`` holds the tokenizer's files; by default the folder named by TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = file.read()
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
