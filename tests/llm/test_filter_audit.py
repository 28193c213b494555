"""Filter interactions against a plain run of all filter orders over made-up documents."""

import random
from fractions import Fraction
from itertools import combinations, permutations
from math import factorial

from carelake.llm import filter_audit
from tests.llm.corpora import documents

LONG = " ".join(f"w{i}" for i in range(250))
TEXTS = [LONG, LONG + " $", "short", "", None, "a " * 300, "A " * 300, LONG.upper(), "5% OFF", LONG + "\x0b\x0cé",
         "b c\x1cd " * 200]


def _fails(rows):
    first = {}
    for doc, text, _ in rows:
        if doc is not None:
            first[text or ""] = min(first.get(text or "", doc), doc)
    for doc, text, _ in rows:
        text = text or ""
        words = [w for w in text.encode().split()]
        yield {name for name, bad in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc is not None and first[text] < doc}.items() if bad}


def _audit(rows, labels):
    good, toxic = ({i for i, *flags in labels if flags[k] == 1} for k in (0, 1))
    expected, fails = {}, list(_fails(rows))
    for part in {lang or "" for *_, lang in rows}:
        docs = [(i, f) for (i, _, lang), f in zip(rows, fails) if (lang or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                shares[name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in docs) - len(gone),
                    sum(f == {name} for _, f in docs), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
        for (p, order, step), row in list(expected.items()):
            if p == part:
                expected[p, order, step] = (*row[:6], shares[order[step - 1]])
    return expected


def test_every_order_equals_a_plain_run(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(TEXTS), rng.choice(["en", "fr", None])) for i in range(120)]
    rows += [rows[0], rows[1], (None, LONG, "en"), (None, "short", "")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)] + [(None, 1, 1)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(documents(spark, rows), table).collect()
    expected = _audit(rows, [label for label in labels if label[0] is not None])
    assert {(r.part, r.filter_order, r.step): tuple(r[3:]) for r in got} == expected
    assert len(got) == len(expected) == 600 * 3


def test_empty_table_gives_no_rows(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(documents(spark, []), labels).count() == 0


def test_least_squares_shares_are_shapley_values():
    weights = filter_audit.shapley_weights(4)
    for i in range(4):
        others = [j for j in range(4) if j != i]
        expected = dict.fromkeys(range(16), 0)
        for size in range(4):
            for group in combinations(others, size):
                s, w = sum(1 << j for j in group), Fraction(factorial(size) * factorial(3 - size))
                expected[s | 1 << i] += w
                expected[s] -= w
        expected[0] = 0  # removes nothing
        assert weights[i].tolist() == [expected[s] for s in range(16)]
