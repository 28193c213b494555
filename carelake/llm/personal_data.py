"""Find personal data in texts, plain or disguised, at exact source offsets.

Four kinds of identifier are found: e-mail addresses, IPv4 addresses, payment
cards and international phone numbers. A text is searched as it stands, and,
when it holds signs of disguise, once more after a chain of transducers has
undone homoglyphs, spelled digits and "at"/"dot" spellings. Each transducer
keeps, for every character it writes, the source characters it came from, so
whatever is found in the normalised text maps back to a span of the original.

Null and empty texts have no spans. Rows are independent of each other, so
repeated rows give repeated results.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DOTTED_DIGITS = re.compile(r"[0-9]\.[0-9]")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    # Anchored on "@": the local part is the run of allowed characters before it.
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _ips(text: str) -> Iterator[Span]:
    if not _DOTTED_DIGITS.search(text):
        return
    for m in _IP.finditer(text):
        parts = (p.lstrip("0") for p in m[0].split("."))
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield m.span()


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


_FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


def _lookalikes() -> dict[int, str]:
    # Cyrillic and Greek letters drawn like Latin ones, then the letters they pass for.
    table = dict(zip(
        map(ord, "АВЕКМНОРСТУХЅІЈаеорсухѕіјԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν"),
        "ABEKMHOPCTYXSIJaeopcyxsijdqwABEZHIKMNOPTYXoav"))
    for code in range(0x80, 0x1FBFF):
        char = chr(code)
        digit = unicodedata.decimal(char, None)
        if digit is not None:
            table[code] = str(digit)
        elif unicodedata.decomposition(char).startswith(("<wide>", "<font>", "<small>")):
            plain = unicodedata.normalize("NFKC", char)
            if len(plain) == 1 and plain.isascii():
                table[code] = plain
    return table | {ord("。"): ".", ord("․"): "."}


_LOOKALIKES = _lookalikes()
_LOOKALIKE_CHARS = frozenset(map(chr, _LOOKALIKES))


def _has_lookalikes(text: str) -> bool:
    try:
        text.encode("latin-1")  # quick, and no character of Latin-1 is a lookalike
        return False
    except UnicodeEncodeError:
        return not _LOOKALIKE_CHARS.isdisjoint(text)


_DIGIT_WORDS = {w: str(i) for i, w in enumerate(
    ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"))}
_WORD = "(?:" + "|".join(_DIGIT_WORDS) + ")"
_BRACKETED = re.compile(r"[\[({<]\s?(?:at|dot|@|\.)\s?[\])}>]")
_TWO_DIGITS = re.compile(rf"{_WORD}[\s,-]{{1,3}}(?:{_WORD}|[0-9])")
_SPELLED = re.compile(
    rf"\b(?:plus[\s-]{{1,3}})?{_WORD}(?:(?:[\s,-]{{1,3}}|\sdot\s)(?:{_WORD}|[0-9]+))+\b", re.I)
_SPELLED_PART = re.compile(rf"plus|{_WORD}|dot|[0-9]", re.I)
_AT_OR_DOT = re.compile(
    r"(?<=[A-Za-z0-9])(?:"
    r"\s{0,2}[\[({<]\s?(?:(?P<at>at|@)|dot|\.)\s?[\])}>]\s{0,2}"
    r"|\s(?P<word_at>at)\s(?=[A-Za-z0-9-]+(?:\sdot\s[A-Za-z0-9-]+)+)"
    r"|\sdot\s)(?=[A-Za-z0-9])", re.I)


def _has_signs(lower: str) -> bool:
    """Whether a lower-case text may hold an identifier in disguise; the cheap tests come first."""
    return bool("dot" in lower and re.search(r"\sdot\s", lower) or _BRACKETED.search(lower)
                or _TWO_DIGITS.search(lower))


# What a transducer writes for a match: characters with their place in the match.
Written = list[tuple[str, int, int]]


def _write_digits(m: re.Match[str]) -> Written:
    signs = _DIGIT_WORDS | {"plus": "+", "dot": "."}
    return [(signs.get(p[0].lower(), p[0]), *p.span()) for p in _SPELLED_PART.finditer(m[0])]


def _write_at_or_dot(m: re.Match[str]) -> Written:
    return [("@" if m["at"] or m["word_at"] else ".", 0, len(m[0]))]


class _Aligned:
    """A text with the source span that each of its characters stands for."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern[str], write: Callable[[re.Match[str]], Written]) -> None:
        texts, starts, ends, last = [], [], [], 0
        for m in pattern.finditer(self.text):
            written = write(m)
            texts += [self.text[last:m.start()], "".join(w[0] for w in written)]
            starts += [self.starts[last:m.start()], self.starts[[m.start() + w[1] for w in written]]]
            ends += [self.ends[last:m.start()], self.ends[[m.start() + w[2] - 1 for w in written]]]
            last = m.end()
        if last:
            self.text = "".join(texts) + self.text[last:]
            self.starts = np.concatenate([*starts, self.starts[last:]])
            self.ends = np.concatenate([*ends, self.ends[last:]])


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Identifiers written openly: (kind, start, end) by kind, then start."""
    return [(kind, *span) for kind in KINDS for span in _FINDERS[kind](text)]


def find_disguised(text: str) -> list[tuple[str, int, int]]:
    """Identifiers of the normalised text, at their places in ``text``."""
    folded = text.translate(_LOOKALIKES) if _has_lookalikes(text) else text
    signs = _has_signs(folded.lower())
    if folded is text and not signs:
        return []
    aligned = _Aligned(folded)
    if signs:
        aligned.rewrite(_SPELLED, _write_digits)
        aligned.rewrite(_AT_OR_DOT, _write_at_or_dot)
    return [(kind, int(aligned.starts[a]), int(aligned.ends[b - 1]))
            for kind, a, b in find_plain(aligned.text)]


def find_all(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Open and disguised identifiers together, each span once: (kind, start, end, open)."""
    if not text:
        return []
    plain = find_plain(text)
    extra = set(find_disguised(text)) - set(plain)
    found = [(*s, True) for s in plain] + [(*s, False) for s in extra]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), *s[1:3])) if extra else found


_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("plain", T.BooleanType())]))


@F.pandas_udf(_SPANS)
def personal_spans(texts: pd.Series) -> pd.Series:
    """Spans of personal data in each text; ``plain`` marks those written openly."""
    names = ("kind", "start", "end", "plain")
    return texts.map(lambda text: [dict(zip(names, span)) for span in find_all(text)])


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Each text with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans are replaced together, under the kind of the earliest.
    """
    def redact(text: str | None) -> str | None:
        if not (spans := find_all(text)):
            return text
        parts, last = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
            if start >= last:
                parts += [text[last:start], f"[{kind.upper()}]"]
            last = max(last, end)
        return "".join(parts) + text[last:]
    return texts.map(redact)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars`` brought up to date."""
    clean = docs.withColumn("text", redacted("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars"))
                                 .otherwise(F.length("text")).cast(kind))
    return clean


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the openly
    written identifiers, and all spans, as ``kind:start:end`` joined by commas."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", personal_spans("text").alias("spans"))
    plain = F.filter("spans", lambda s: s["plain"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS),
        F.sha2(joined(plain), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
