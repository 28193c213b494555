"""Small corpora, made up for the tests, against plain Python versions of each operator."""

import hashlib
import os
import re
import sys
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from carelake.llm import (contamination, language, licenses, mixing, near_duplicates, page_text, page_trees,
                          personal_data, repeated_text, token_counts, vector_search)

DOCS = "doc_id long, text string, lang string, source string, n_chars int, size string, row string, spot string"
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[:200])


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source), with extra columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, t, lang, s, None if t is None else len(t), "x", "y", "z") for i, t, lang, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd(spark):
    edited = LONG.replace("w100 ", "other ")
    return documents(spark, [
        (1, LONG, "en", "a"), (2, edited, "en", "a"), (3, LONG, None, None), (3, LONG, None, None),
        (4, "", "en", "b"), (5, None, "fr", "b"), (None, "only four words here", "en", None),
        (6, " ".join(WORDS[200:400]), "en", "c"), (7, "... --- !!!", "xx", "c"), (8, "é" * 5000, "fr", "a")])


def test_near_copies_share_a_class(spark, odd):
    texts = near_duplicates.near_duplicate_texts(odd).collect()
    label = {r.first_id: r.label for r in texts}
    assert label[1] == label[2] != label[6]
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "6", "7", "8", "None"]


def test_full_comparison_joins_what_no_leader_joins():
    runs = [np.arange(100), np.arange(8, 108), np.arange(16, 116), np.arange(500, 600)]
    table = pa.table({"node": [1, 2, 3, 4], "runs": pa.array([r.tolist() for r in runs], pa.list_(pa.int32()))})
    edges = near_duplicates._linked_in_block((), table).to_pydict()
    assert {frozenset(e) for e in zip(edges["src"], edges["dst"])} == {frozenset((1, 2)), frozenset((1, 3))}


def test_full_comparison_joins_classes_and_not_their_texts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    starts = [0] * 30 + [5, 1000, 1005, 2000, 3000, 4000, 5000]  # 30 texts of one class and 7 others in a bucket
    runs = spark.createDataFrame([(n, list(range(s, s + 100))) for n, s in enumerate(starts)],
                                 "node long, runs array<int>")
    buckets = runs.selectExpr("7L as band", "node")
    classes = spark.createDataFrame([(n, 0) for n in range(30)], "v long, label long")
    edges = near_duplicates._compared_in_full(near_duplicates._open_buckets(buckets, classes), runs).collect()
    assert {frozenset(e) for e in edges} == {frozenset((0, 30)), frozenset((31, 32))}


def _hits(text, items):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, found = set(), set()
    for name, item in items:
        own = item.split()
        n = min(13, len(own))
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words)):
            if tuple(words[k:k + n]) in windows:
                hit.update(range(k, k + n))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


def test_contamination_finds_every_window_and_short_items(spark, odd):
    items = [(1, " ".join(WORDS[50:80])), (2, "four words here"), (3, "w7"), (4, ""), (10, " ".join(WORDS[190:203]))]
    table = spark.createDataFrame([*items, (11, None)], "item_id long, text string")
    got = [(r.n_words, r.n_hit, r["items"]) for r in contamination.contamination(odd, table).collect()]
    expected = [_hits(r.text, items) for r in odd.collect()]
    assert sorted(got) == sorted(expected)
    assert contamination.drop_contaminated(odd, table).columns == odd.columns


def test_disguised_identifiers_keep_their_place():
    text = "ask jane [at] example [dot] com or plus one two three four five five five one two"
    found = [(kind, text[a:b], plain) for kind, a, b, plain in personal_data.find_all(text)]
    assert found == [("email", "jane [at] example [dot] com", False),
                     ("phone", "plus one two three four five five five one two", False)]
    assert personal_data.find_all("meet me at noon. dot the i, one of two") == []


def test_spelled_digits_between_figures():
    # Made-up number.
    text = "Call +49 one 7 two 5 three 4 six 0 nine today"
    assert [text[a:b] for _, a, b, _ in personal_data.find_all(text)] == ["+49 one 7 two 5 three 4 six 0 nine"]


def test_redaction_leaves_other_text(spark):
    docs = documents(spark, [(1, "mail a.b@example.com now", "en", "s"), (2, None, "en", "s"), (3, "", "en", "s")])
    assert [(r.text, r.n_chars) for r in personal_data.redact_personal_data(docs).orderBy("doc_id").collect()] == [
        ("mail [EMAIL] now", 16), (None, None), ("", 0)]


def test_mix_meets_targets_without_taking_a_document_thrice(spark):
    rows = [(i, "word " * (1 + i % 7), "en", "abc"[i % 3] if i % 4 else None) for i in range(900)]
    docs = documents(spark, rows)
    sized = mixing.sized_documents(docs)
    plan = {r.source: r for r in mixing.hash_thresholds(sized, mixing.source_targets(sized)).collect()}
    total = sum(r.source_size for r in plan.values())
    assert sum(r.target for r in plan.values()) == pytest.approx(1.5 * total)
    taken = mixing.mix_sources(docs)
    assert taken.columns == docs.columns
    words = {r.source: r.n for r in taken.groupBy("source").agg(F.sum(mixing.word_count("text")).alias("n")).collect()}
    for source, r in plan.items():
        assert abs(words[source] - r.target) <= 7
        assert r.target <= 2 * r.source_size
    assert taken.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_language_from_text_alone(spark):
    import random
    rng = random.Random(3)
    vocabulary = {"aa": ["the", "house", "stands", "near", "water"], "bb": ["zug", "fährt", "über", "brücke", "nacht"]}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=30)), lang, "h")
            for i in range(200) for lang in ["aa" if i % 2 else "bb"]]
    models = language.fit_models(documents(spark, rows[:100]))
    held_out = models.log_likelihoods(pa.array([r[1] for r in rows[100:]]))
    assert [models.languages[k] for k in held_out[:, :2].argmax(axis=1)] == [r[2] for r in rows[100:]]
    odd_rows = [(900, "", "aa", "h"), (901, None, None, None), (902, "qqq 888 xxx jjj " * 9, None, "h")]
    kept = language.keep_identified(documents(spark, rows + odd_rows))
    assert kept.count() == 200 and kept.columns == documents(spark, rows[:1]).columns


def test_rare_language_has_a_model(spark):
    rows = [(i, f"the house number {i} stands near water", "aa", "h") for i in range(3000)]
    rows += [(5000 + i, f"zug {i} fährt über brücke nacht", "bb", "h") for i in range(3)]
    models = language.fit_models(documents(spark, rows), rows=20)
    assert models.languages == ("aa", "bb")
    assert models.log_likelihoods(pa.array(["brücke über nacht"])).argmax() == 1


def test_markup_host_and_suffix_decide_where_text_cannot(spark):
    words = {"en": "the house of my friend is near the river and the old bridge ",
             "fr": "la maison de mon ami est près de la rivière et du vieux pont "}
    models = language.fit_models(documents(spark, [(i, t * 3, lang, None) for i in range(30) for lang, t in words.items()]))

    def page(text, declared=None):
        return f"<html{f' lang={declared!r}' if declared else ''}><body><p>{text}</p></body></html>"
    rows = [(i, f"http://www.maison{i % 3}.example.fr/{i}", page(words["fr"])) for i in range(90)]
    rows += [(100 + i, f"http://www.house{i % 3}.example.uk/{i}", page(words["en"])) for i in range(90)]
    # Text that both languages could have: decided by suffix, host or markup alone.
    rows += [(901, "http://new.example.fr/", page("a")), (902, "http://new.example.uk/", page("a")),
             (903, "http://www.house1.example.uk/x", page("a")), (904, None, page("a", "fr-CA")), (905, None, page("a", "EN")),
             (906, "http://www.house1.example.uk/y", page(words["fr"] * 3)), (907, None, None), (908, "no address", "")]
    found = {r.page_id: (r.lang, r.accepted) for r in language.identify(language.page_evidence(
        spark.createDataFrame(rows, "page_id long, url string, html string"), models), models).collect()}
    assert [found[i][0] for i in range(901, 907)] == ["fr", "en", "en", "fr", "en", "fr"]
    assert found[907] == found[908] == ("und", False) and len(found) == len(rows)


def test_models_are_for_the_commonest_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "LANGUAGES", 2)
    rows = [(i, f"text number {i}", lang, None) for i, lang in enumerate(["en"] * 5 + ["fr"] * 4 + ["x1", "x2", "x3"])]
    assert language.fit_models(documents(spark, rows)).languages == ("en", "fr")


def test_token_counts_follow_the_tokenizer():
    from tokenizers import Tokenizer, models
    pieces = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -4.0, "▁a": -5.0, "ba": -3.5, "bab": -5.5, "▁▁": -4.0}
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items()], 0))
    counts = token_counts.UnigramVocabulary(pieces)
    for text in ["abab", "a  bab", "xyab", "b x y  a", "aé☃b", "abbabab ba"]:
        assert counts.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), text
    assert counts.count(None) == counts.count("") == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_scored_pieces_count_as_a_unigram_tokenizer(spark, sf001):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.PIECES_FILE), "rb") as file:
        published = file.read()
    counts = token_counts.score_pieces(docs, published)
    # The same pieces and scores as a model of the library itself.
    model = ModelProto.FromString(published)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    model.normalizer_spec.name, model.normalizer_spec.precompiled_charsmap = "identity", b""
    model.normalizer_spec.remove_extra_whitespaces = False
    for piece in model.pieces:
        piece.score = counts.scores.get(piece.piece, piece.score)
    tokenizer = SentencePieceProcessor(model_proto=model.SerializeToString())
    own = token_counts.load_vocabulary(model.SerializeToString())
    assert own.scores == counts.scores
    texts = {r.doc_id: r.text for r in docs.collect()}
    # The library adds up scores in single precision, which is exact for short texts only.
    words = sorted({word for text in texts.values() for word in (text or "").split(" ") if len(word) < 100})
    for phrase in [*words, *map(" ".join, zip(words[::50], words[1::50], words[2::50]))]:
        assert own.count(phrase) == len(tokenizer.encode(phrase)), phrase
    got = {r.doc_id: r.n_tokens for r in token_counts.document_token_counts(spark, sf001).collect()}
    assert got == {doc_id: own.count(text) for doc_id, text in texts.items()}
    assert sum(got.values()) == pytest.approx(sum(len(tokenizer.encode(t or "")) for t in texts.values()), rel=1e-3)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_tables_without_words_have_no_tokens(spark, tmp_path):
    for name, rows in (("blank", [(1, None), (2, "")]), ("empty", [])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = token_counts.document_token_counts(spark, f"{tmp_path}/{name}").collect()
        assert [r.n_tokens for r in got] == [0] * len(rows)


def test_licenses_on_one_line_or_wrapped():
    from carelake.llm.license_templates import TEMPLATES
    matcher = licenses.LicenseMatcher(TEMPLATES)
    wrapped = re.sub(r"(.{60}\S*) ", r"\1\n", TEMPLATES["MIT"][2])
    assert [m[0] for m in matcher.find("Some text.\nLicensed under CC BY-NC 4.0.\nMore.")] == ["CC-BY-NC-4.0"]
    assert "MIT" in [m[0] for m in matcher.find("Intro here.\n" + wrapped + "\nEnd of it.")]
    assert matcher.find("The driver's license was issued.") == matcher.find(None) == []


def test_complete_licenses_in_a_row_and_notices_in_paragraphs():
    from carelake.llm.license_templates import TEMPLATES
    matcher = licenses.LicenseMatcher(TEMPLATES)
    full = {name: max(texts, key=len) for name, texts in TEMPLATES.items()}
    assert "DISCLAIMED" in full["BSD-3-Clause"] and "DISCLAIMS" in full["ISC"]
    wrapped = {name: re.sub(r"(.{60}\S*) ", r"\1\n", text) for name, text in full.items()}
    for name in full:
        assert [m[0] for m in matcher.find(full[name])] == [m[0] for m in matcher.find(wrapped[name])] == [name]
    row = [wrapped[name] for name in ("BSD-3-Clause", "ISC", "ISC", "MIT")]
    assert [m[0] for m in matcher.find("\n\n".join(row))] == ["BSD-3-Clause", "ISC", "ISC", "MIT"]
    text = "We wrote this over many years. It is " + full["CC-BY-4.0"][13:] + " Write to us about anything else you need."
    (name, _, start, end), = matcher.find(text.replace("It is", "This work is"))
    assert name == "CC-BY-4.0" and text.replace("It is", "This work is")[start:end].startswith("This work is licensed")


def test_long_repetitive_texts_take_seconds():
    from carelake.llm.license_templates import TEMPLATES
    notice = TEMPLATES["MIT"][0] + "\n"
    started = time.process_time()
    found = licenses.LicenseMatcher(TEMPLATES).find(notice * (1_000_000 // len(notice)))
    assert len(found) == 1_000_000 // len(notice)
    for part in ("<b></i>", "<b><li></li>", "<ul><li><b></ul></p>", "<td><p></div>"):
        page_text.main_text(part * (1_000_000 // len(part)) + "end")
    assert time.process_time() - started < 60


def test_page_text_without_template_and_surroundings(spark):
    def page(i):
        return (f"<html><head><title>t{i}</title></head><body><div class=top>Site name</div><nav><a>m{i}</a></nav>"
                f"<div><h1>Title {i}</h1><p>First &amp; \n only {i}<p>Second<br>line</div>"
                f"<div class='comments'>Nice {i}</div><div>All rights reserved</div></body></html>")
    rows = [(i, f"http://h.example.com/{i}", page(i)) for i in range(5)]
    rows += [(9, "http://h.example.com/9", None), (10, None, "<p>alone"), (11, "http://x.example.com", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title 3\nFirst & only 3\nSecond line"
    assert (found[9], found[10], found[11]) == ("", "alone", "")


def test_stub_pages_do_not_hide_the_text_of_others(spark):
    stub = "<html><head><title>{}</title></head><body><div id=content>This page was removed</div></body></html>"
    page = "<html><body><div id=content><h1>Title {0}</h1><p>Text of page {0}</p></div></body></html>"
    rows = [(i, f"http://h.example.com/{i}", (stub if i < 3 else page).format(i)) for i in range(8)]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(3, 8)] == [f"Title {i}\nText of page {i}" for i in range(3, 8)]


def test_template_outlasts_stubs_layouts_and_changed_footers(spark):
    def page(i):
        footer = f"All rights reserved {2020 if i == 4 else 2021}"
        deep = "<div>" * 15 + "Site name" + "</div>" * 15
        extra = "<section><h2>Gallery</h2></section>" if i % 3 == 0 else ""
        return (f"<html><body class='page-{i}'>{deep}<div>Home Products About</div>{extra}"
                f"<div><h1>Title {i}</h1><p>Text of page {i}</div><div>{footer}</div></body></html>")
    rows = [(i, f"http://h.example.com/{i}", page(i)) for i in range(12)] + [(20, "http://h.example.com/x", "<p>Oops")]
    found = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Title {i}\nText of page {i}" for i in range(12) if i != 4)
    assert found[4] == "Title 4\nText of page 4\nAll rights reserved 2020" and found[20] == "Oops"


def test_names_count_only_if_they_say_nothing_else():
    def article(part):
        return page_text.main_text(f"<body><article><h1>Title</h1>{part}<p>End</p></article></body>")
    for kept in ('<p class="notice-period">Kept</p>', '<section class="related-work">Kept</section>',
                 '<div id="social-security">Kept</div>', "<p><math><mi>Kept</mi></math></p>"):
        assert article(kept) == "Title\nKept\nEnd"
    for gone in ('<div class="related-posts">x</div>', '<section id="comments">x</section>', '<div class="ad">x</div>',
                 '<article class="comment">x</article>', '<article class="teaser">x</article>'):
        assert article(gone) == "Title\nEnd"
    beside = '<article>Text</article><article class="comment">No</article><article class="card">Other</article>'
    assert page_text.main_text(beside) == "Text"


def _plain_matching(a, b):
    """Simple tree matching by its recursive definition."""
    if a.key != b.key:
        return 0
    best = np.zeros((len(a.parts) + 1, len(b.parts) + 1), int)
    for i, x in enumerate(a.parts):
        for j, y in enumerate(b.parts):
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + _plain_matching(x, y))
    return best[-1, -1] + 1 + (a.text == b.text)


def test_alignment_equals_plain_tree_matching():
    draw = np.random.default_rng(3)

    def tree(depth):
        tag = draw.choice(["div", "section", "table"])
        inner = "".join(tree(depth - 1) for _ in range(draw.integers(1, 4))) if depth else draw.choice(["x", "y"])
        return f"<{tag}>{inner}</{tag}>"
    for _ in range(300):
        a, b = (page_trees.outline(page_trees.parse(tree(3))) for _ in range(2))
        weight, pairs = page_trees.align(a[0], b[0])
        assert all(x.key == y.key for x, y in pairs)
        assert len({id(x) for x, _ in pairs}) == len({id(y) for _, y in pairs}) == len(pairs)
        assert weight == sum(1 + (x.text == y.text) for x, y in pairs) == _plain_matching(a[0], b[0])
        copy = page_trees.unpack(page_trees.pack(a))
        assert [(p.key, p.text, p.shape, p.size) for p in copy] == [(p.key, p.text, p.shape, p.size) for p in a]


def test_large_pages_align_like_small_ones(monkeypatch):
    draw = np.random.default_rng(5)

    def tree(depth):
        tag = draw.choice(["div", "section"])
        inner = "".join(tree(depth - 1) for _ in range(draw.integers(1, 5))) if depth else draw.choice(list("xyz"))
        return f"<{tag}>{inner}</{tag}>"
    for _ in range(200):
        a, b = (page_trees.outline(page_trees.parse(tree(3)))[0] for _ in range(2))
        results = []
        for held in (1 << 15, 0):
            monkeypatch.setattr(page_trees, "HELD", held)
            weight, pairs = page_trees.align(a, b)
            results.append((weight, [(id(x), id(y)) for x, y in pairs]))
        assert results[0] == results[1]
    # Made-up lists of 300 and 299 cards; the constant card stands one place earlier in the second.
    monkeypatch.undo()
    cards = [f"<div><div>{i}</div></div>" for i in range(600)]
    a, b = (page_trees.outline(page_trees.parse("".join(c)))[0]
            for c in ([*cards[:200], "<div><div>same</div></div>", *cards[200:299]],
                      [*cards[300:499], "<div><div>same</div></div>", *cards[499:598]]))
    _, pairs = page_trees.align(a, b)
    assert any(x.text == y.text for x, y in pairs)


def test_wide_and_deep_pages_align_in_seconds():
    started = time.process_time()
    wide = page_trees.outline(page_trees.parse("".join(f"<div>{i}</div>" for i in range(50_000))))
    other = page_trees.outline(page_trees.parse("".join(f"<div>{i}</div>" for i in range(7, 30_000))))
    deep = page_trees.outline(page_trees.parse("<div>" * 100_000 + "x"))
    short = page_trees.outline(page_trees.parse("<div>" * 50_000 + "<p>y"))
    assert len(page_trees.align(wide[0], other[0])[1]) > 29_000
    assert len(page_trees.align(deep[0], short[0])[1]) > 49_000
    assert time.process_time() - started < 60


def test_repeated_strings_at_copied_edges_and_in_periods(spark):
    # Made-up texts: passages copied at random cuts, with single changed letters, and periodic runs.
    draw = np.random.default_rng(5)
    base = "".join(draw.choice(list("abcdefgh "), 3000))
    rows = []
    for i in range(60):
        start = int(draw.integers(0, 2500))
        copy = list(base[start:start + int(draw.integers(90, 500))])
        copy[int(draw.integers(0, len(copy)))] = "#"
        fill = str(draw.choice(["", "-" * 150, "ab" * 90, "xyz-" * 40 + "q" + "xyz-" * 40]))
        own = "".join(draw.choice(list("ijklmnop"), int(draw.integers(0, 150))))
        rows.append((i, own + "".join(copy) + fill + base[start:start + 120]))
    seen, expected = set(), []
    for i, text in rows:
        gone = np.zeros(len(text), bool)
        for j in range(len(text) - 99):
            if text[j:j + 100] in seen:
                gone[j:j + 100] = True
            seen.add(text[j:j + 100])
        expected.append((i, "".join(np.array(list(text))[~gone]).encode()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, bytes(r.kept)) for r in repeated_text.remove_repeated(docs).collect())
    assert got == expected


def test_repeated_strings_keep_their_first_place(spark):
    import random
    rng = random.Random(1)
    base = "".join(rng.choices("abcdefgh ", k=700))
    texts = [(1, base), (2, "xx" + base[50:400] + "yy" + base[300:420]), (2, base[:90]), (3, "ab" * 200), (4, "é" + base[600:]),
             (5, None), (6, ""), (None, base[100:260]), (7, base)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    seen, expected = set(), []
    for doc_id, text in sorted(texts, key=lambda t: (t[0] is None, t[0] or 0)):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        kept = bytes(c for k, c in enumerate(data) if k not in gone)
        expected.append((str(doc_id), len(data), len(gone), hashlib.sha256(kept).hexdigest()))
    got = [(str(r.doc_id), r.n_bytes, r.n_removed, r.kept_sha256) for r in repeated_text.remove_repeated(docs).collect()]
    assert sorted(got) == sorted(expected)


def test_vector_search_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(600, 16)).astype(np.float32) * rng.uniform(0.5, 2, (600, 1)).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd_rows = [(1001, None), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16)]
    table = spark.createDataFrame(rows + odd_rows, "vec_id long, vector array<float>")
    found = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=5).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = points.astype(np.float64) @ points.astype(np.float64).T
    np.fill_diagonal(scores, -np.inf)
    hits = [len(found[q] & set(np.argsort(-scores[q])[:5].tolist())) for q in range(0, 600, 20)]
    assert sum(hits) >= 0.9 * 5 * len(hits)


def test_vector_search_fills_answers_of_small_tables(spark):
    points = np.random.default_rng(4).normal(size=(25, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<float>")
    found = vector_search.nearest(table, F.lit(True), k=20).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [20] * 25


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.drop_near_duplicates(none).count() == 0
    assert contamination.contamination(none, items).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert language.keep_identified(none).count() == 0
    assert repeated_text.remove_repeated(none.select("doc_id", "text")).count() == 0
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, vector array<float>"), F.lit(True)).count() == 0
    assert page_text.extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
