"""Count the tokens that a unigram tokenizer would make, without making them.

An Aho-Corasick automaton enumerates the vocabulary pieces that end at each
character; a Viterbi pass keeps, for every end, only the best score and the
number of pieces behind it. Ties go to the piece that starts first, as in the
tokenizer itself. A character that no piece covers costs the unknown score and
counts one token per UTF-8 byte where the vocabulary has byte pieces, else one
token per run of such characters.

Texts are counted word by word, which is exact as long as no piece reaches
over the start of a word; vocabularies that have such pieces are counted text
by text. Null and empty texts have no tokens.

Where a tokenizer comes without such scores, they are estimated: its pieces
stay as published, and each piece's probability follows from how often the
tokenizer uses it in all texts. Tasks count pieces, so whatever the size of the
corpus, one number per piece is shuffled and collected.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: File of the tokenizer whose pieces are scored.
PIECES_FILE = "piece_bpe_32k.model"
SCORE_STEP = 2.0**-12
#: Different words that a task gathers before it splits them into pieces.
GATHERED = 500_000
#: Words whose counts a Python worker remembers, and the longest of them.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 48


@dataclass
class UnigramVocabulary:
    """Pieces with their log-probabilities; ``byte_pieces``: unknown characters are spelled in bytes."""

    scores: dict[str, float]
    byte_pieces: bool = False

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _segments(self) -> re.Pattern[str]:
        over = re.compile(f"[^{SPACE}]{SPACE}|.\n|\n.", re.S)
        return re.compile(".+", re.S) if any(map(over.search, self.scores)) else re.compile(" *[^ \n]+|\n| +")

    @cached_property
    def _unknown(self) -> float:
        return min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY

    @cached_property
    def _single(self) -> frozenset[str]:
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    def _best(self, segment: str) -> int:
        text = segment.replace(" ", SPACE)
        return self._best_known(text) if self._single.issuperset(text) else self._best_any(text)

    def _best_known(self, text: str) -> int:
        # Pieces come by their end, the longest first, so a tie keeps the one that starts first.
        score, count = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        for last, (length, own) in self._automaton.iter(text):
            start = last + 1 - length
            total = score[start] + own
            if total > score[last + 1]:
                score[last + 1] = total
                count[last + 1] = count[start] + 1
        return count[-1]

    def _best_any(self, text: str) -> int:
        n = len(text)
        score, count, unknown = [0.0] * (n + 1), [0] * (n + 1), [False] * (n + 1)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for last, match in self._automaton.iter(text):
            ending[last + 1].append(match)
        for end in range(1, n + 1):
            best, longest = None, 0
            for length, own in ending[end]:
                total = score[end - length] + own
                if best is None or total > best or total == best and length > longest:
                    best, longest = total, length
            if all(length > 1 for length, _ in ending[end]):
                total = score[end - 1] + self._unknown
                if best is None or total > best:
                    score[end], unknown[end] = total, True
                    size = len(text[end - 1].encode("utf-8", "surrogatepass")) if self.byte_pieces \
                        else not unknown[end - 1]
                    count[end] = count[end - 1] + size
                    continue
            score[end], count[end] = best, count[end - longest] + 1
        return count[n]

    @cached_property
    def _counts(self) -> dict[str, int]:
        best = self._best

        class Counts(dict):
            def __missing__(self, segment: str) -> int:
                n = best(segment)
                if len(segment) <= LONGEST_REMEMBERED:
                    if len(self) >= REMEMBERED:
                        self.clear()
                    self[segment] = n
                return n

        return Counts()

    def count(self, text: str | None) -> int:
        return sum(map(self._counts.__getitem__, self._segments.findall(" " + text))) if text else 0


def _ordinary_pieces(tokenizer: SentencePieceProcessor) -> list[int]:
    return [i for i in range(tokenizer.get_piece_size())
            if not (tokenizer.is_byte(i) or tokenizer.is_control(i) or tokenizer.is_unknown(i))]


def load_vocabulary(model: bytes) -> UnigramVocabulary:
    """The ordinary pieces of a SentencePiece unigram model, with their scores."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    if ModelProto.FromString(model).trainer_spec.model_type != TrainerSpec.UNIGRAM:
        raise ValueError("not a unigram model: its scores are no log-probabilities")
    tokenizer = SentencePieceProcessor(model_proto=model)
    return UnigramVocabulary({tokenizer.id_to_piece(i): tokenizer.get_score(i) for i in _ordinary_pieces(tokenizer)},
                             byte_pieces=any(map(tokenizer.is_byte, range(tokenizer.get_piece_size()))))


def score_pieces(texts: DataFrame, model: bytes, text: str = "text") -> UnigramVocabulary:
    """The pieces of any SentencePiece ``model``, scored by their use in the column ``text``.

    Each piece counts once more than it occurs, so pieces without any use, and
    tables without any word, still give a vocabulary. Scores are rounded to
    multiples of ``SCORE_STEP``: their sums are then exact, and so are ties.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=model)
        used, words = np.zeros(tokenizer.get_piece_size(), dtype="int64"), Counter()

        def split_words() -> None:
            for ids, n in zip(tokenizer.encode(list(words), num_threads=1), words.values()):
                for i in ids:
                    used[i] += n
            words.clear()

        for batch in batches:
            for value in batch.column(0):
                words.update((value.as_py() or "").split())
                if len(words) >= GATHERED:
                    split_words()
        split_words()
        pieces = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pieces, used[pieces]], ["piece", "n"])

    rows = texts.select(text).mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    used = {r.piece: r.n for r in rows.collect()}  # at most one row per piece
    tokenizer = SentencePieceProcessor(model_proto=model)
    pieces = _ordinary_pieces(tokenizer)
    total = sum(used.get(i, 0) + 1 for i in pieces)
    return UnigramVocabulary({
        tokenizer.id_to_piece(i): round(math.log((used.get(i, 0) + 1) / total) / SCORE_STEP) * SCORE_STEP
        for i in pieces}, byte_pieces=True)


_LOADED: dict[str, UnigramVocabulary] = {}


def token_count(text: str, vocabulary: UnigramVocabulary) -> Column:
    """Number of tokens of the text column ``text``."""
    shared = SparkSession.active().sparkContext.broadcast((vocabulary.scores, vocabulary.byte_pieces))
    key = str(id(shared))

    @F.pandas_udf(T.LongType())
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _LOADED:  # one automaton for all tasks of a worker
            _LOADED.clear()
            _LOADED[key] = UnigramVocabulary(*shared.value)
        for texts in batches:
            yield texts.map(_LOADED[key].count).astype("int64")

    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under a public vocabulary scored on all documents.

    ``tokenizer_dir`` holds the tokenizer's files; by default the folder named by TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECES_FILE), "rb") as file:
        vocabulary = score_pieces(docs, file.read())
    return docs.select("doc_id", token_count("text", vocabulary).alias("n_tokens"))
