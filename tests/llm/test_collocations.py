"""Phrases and scores against plain counting over made-up documents."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from carelake.llm import collocations
from tests.llm.corpora import documents


def _expected(rows, least, longest, best):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and a >= counts[(p[0], *p[i:j])]}
    found = []
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            n = totals[lang]
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.append((lang, -score, -a, " ".join(words).encode(), left, right, n))
    rank, result = Counter(), []
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return result


@pytest.mark.parametrize("dense_from", [1, 50, 10**9])
def test_dense_and_sorted_tiles_count_alike(dense_from):
    rng = np.random.default_rng(2)
    symbols = rng.integers(-2**63, 2**63 - 1, 3000)
    counter, expected, got = collocations.PairCounter(symbols[:2048], dense_from), Counter(), Counter()
    for _ in range(3):
        left, right = symbols[rng.zipf(1.3, (2, 5000)) % 3000]
        expected.update(collocations._pair_symbols(left, right).tolist())
        batches = [*counter.add(left, right)]
    for batch in [*batches, *counter.finish()]:
        for pair, n in zip(*batch.to_pydict().values()):
            got[pair] += n
    assert got == expected


def test_phrases_equal_plain_counting(spark):
    rng = random.Random(7)
    words = ["New", "york", "city", "of", "the", "É", "é", "a", "a", "x y", "#"] + [f"w{i}" for i in range(30)]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(60))
        rows.append((i, text + rng.choice(["new york city hall of fame", "a a a a a a", ""]), rng.choice(["en", "fr", None])))
    rows += [(200, None, "en"), (201, "", None), (202, "only. one, word", "xx"), rows[0]]
    got = collocations.collocations(documents(spark, rows), least=5, best=40).collect()
    assert sorted(map(tuple, got)) == sorted(_expected(rows, 5, 5, 40))


def test_empty_table_has_no_phrases(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
