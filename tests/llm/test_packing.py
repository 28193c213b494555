"""Packed sequences: nothing lost, nothing padded, tokens as the tokenizer gives them."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelake.llm import packing
from tests.llm.corpora import documents

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(FOLDER, packing.RANKS_FILE), "rb") as file:
        return file.read()


def _check(pieces, rows, window):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = sorted(tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for _, text, _ in rows)
    by_doc, sequences = {}, {}
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc.setdefault(p.doc_id, []).append((p.start, ids, p.doc_tokens))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in by_doc.values():
        assert sum(len(ids) for _, ids, _ in parts) == parts[0][2]
    whole = sorted(sum((ids for _, ids, _ in sorted(parts)), []) for parts in by_doc.values())
    assert whole == expected
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window and end & (end - 1) == 0 or end == window


def test_round_trip_without_padding(spark, ranks):
    rng = random.Random(3)
    words = ["the", "naïve", "  two", "\n\n", "日本語", "<|endoftext|>", "it's", "x" * 90]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 40, 300]))), "en") for i in range(200)]
    rows += [(200, None, None), (201, "", "en"), (202, "long " * 30_000, "en")]
    for window in (64, 2048):
        _check(packing.pack_documents(documents(spark, rows), ranks, window).collect(), rows, window)


def test_one_document_and_none(spark, ranks):
    rows = [(1, "three small words", "en")]
    _check(packing.pack_documents(documents(spark, rows), ranks).collect(), rows, 2048)
    assert packing.pack_documents(documents(spark, []), ranks).count() == 0


def test_matching_lengths_stay_whole():
    histogram = np.zeros(101, dtype="int64")
    histogram[[100, 70, 30, 50, 25]] = 5, 40, 40, 10, 20
    plan = packing.plan_packing(histogram)
    assert plan.row_length == 0 and plan.first_cut == 5 + 40 + 10
