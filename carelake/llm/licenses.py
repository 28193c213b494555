"""Find licence texts and notices in documents by the Dice coefficient of word bigrams.

A licence is found wherever it stands: on one line, wrapped over many, inside a
paragraph, or next to others. For each template, passages grow and shrink at both
ends until their coefficient is furthest above the limit for their size. Where
passages overlap, the one furthest above it is kept. Case, punctuation and white
space don't count.

Two bounds spare most comparisons, and neither changes a result. A template
is only looked for in texts that share enough bigrams with it. And a matching
passage must hold at least one of a few telling words of the template: those
whose bigrams are so many that a passage without them can't reach the
coefficient.

Null and empty texts have no licence. Ties go to the licence that is first by name.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.license_templates import TEMPLATES

SIMILARITY = 0.85
#: How many times longer than its different bigrams a passage may be.
REPEATING = 4

_WORD = re.compile(r"[^\W_]+")
_REST_OF_LINE = re.compile(r"(?:[^\w\n]|_)*(?:\n|\Z)")
Bigrams = frozenset[tuple[str, str]]


def bigrams(text: str) -> Bigrams:
    """Pairs of neighbouring words; a single word is paired with nothing."""
    words = _WORD.findall(text.lower())
    return frozenset(zip(words, words[1:])) or frozenset((w, "") for w in words)


def dice(a: Bigrams, b: Bigrams) -> float:
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 0.0


def _whole_lines(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the rest of its first and last line, where that holds no words."""
    line = text.rfind("\n", 0, start) + 1
    rest = _REST_OF_LINE.match(text, end)
    return start if _WORD.search(text, line, start) else line, rest.end() if rest else end


class LicenseMatcher:
    """Licence templates, indexed for comparison with passages."""

    def __init__(self, templates: Mapping[str, Sequence[str]], similarity: float = SIMILARITY) -> None:
        self.similarity = similarity
        self.templates = sorted((name, bigrams(t)) for name, texts in templates.items() for t in texts)

    def _telling_words(self, template: Bigrams) -> set[str]:
        # A match shares at least s / (2 - s) of the template's bigrams. Take words, the
        # longest first, until the bigrams without any of them are fewer than that.
        needed = self.similarity / (2 - self.similarity) * len(template)
        chosen: set[str] = set()
        for word in sorted({w for pair in template for w in pair if w}, key=lambda w: (-len(w), w)):
            if sum(not chosen.intersection(pair) for pair in template) < needed:
                break
            chosen.add(word)
        return chosen

    @cached_property
    def _finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for word in set().union(*(self._telling_words(t) for _, t in self.templates)):
            finder.add_word(word, word)
        finder.make_automaton()
        return finder

    def _reach(self, pairs: Sequence[tuple[str, str]], start: int, step: int, template: Bigrams) -> int:
        """Where a passage from ``start`` in direction ``step`` is furthest above the required coefficient."""
        longest = len(template) * (2 - self.similarity) / self.similarity
        seen: set[tuple[str, str]] = set()
        best, margin, most = start, 0.0, 0.0
        end = start + step * int(REPEATING * longest)
        for k in range(start, min(end, len(pairs)) if step > 0 else max(end, -1), step):
            pair = pairs[k]
            if pair not in seen:
                if len(seen) >= longest:
                    break
                seen.add(pair)
                margin += (2 if pair in template else 0) - self.similarity
                if margin > most:
                    best, most = k, margin
        return best

    def _matches(self, pairs: Sequence[tuple[str, str]], template: Bigrams) -> Iterator[tuple[float, float, int, int]]:
        """(margin, similarity, first, last pair) of the passages that match ``template``."""
        hits = [k for k, pair in enumerate(pairs) if pair in template]
        at = 0
        while at < len(hits):
            last = self._reach(pairs, hits[at], 1, template)
            first = self._reach(pairs, last, -1, template)
            last = self._reach(pairs, first, 1, template)
            own = frozenset(pairs[first:last + 1])
            score = dice(own, template)
            if score >= self.similarity:
                yield (score - self.similarity) * (len(own) + len(template)), score, first, last
                at = max(at + 1, bisect_right(hits, last))
            else:
                at = max(at + 1, bisect_right(hits, first))

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, similarity, start, end) of every passage that matches, in order."""
        if not text or next(self._finder.iter(text.lower()), None) is None:
            return []
        # In lower case only after the split, so that the words stay those of the text.
        words = "\n".join(_WORD.findall(text)).lower().split("\n")
        pairs = list(zip(words, words[1:]))
        own = frozenset(pairs)
        needed = self.similarity / (2 - self.similarity)
        found = [(-margin, name, score, first, last) for name, template in self.templates
                 if len(own & template) >= needed * len(template)
                 for margin, score, first, last in self._matches(pairs, template)]
        if not found:
            return []
        places = [m.span() for m in _WORD.finditer(text)]
        kept: list[tuple[str, float, int, int]] = []  # in order of their starts
        for _, name, score, first, last in sorted(found):
            start, end = _whole_lines(text, places[first][0], places[last + 1][1])
            i = bisect_right(kept, start, key=lambda match: match[2])
            if (i == 0 or kept[i - 1][3] <= start) and (i == len(kept) or end <= kept[i][2]):
                kept.insert(i, (name, score, start, end))
        return kept


_FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType()),
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))

_MATCHER = LicenseMatcher(TEMPLATES)


@F.pandas_udf(_FOUND)
def license_passages(texts: pd.Series) -> pd.Series:
    """Passages of each text that match a licence template."""
    names = ("license", "similarity", "start", "end")
    return texts.map(lambda text: [dict(zip(names, found)) for found in _MATCHER.find(text)])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: the closest one, all names, and where they are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", license_passages("text").alias("passages"))
    best = F.element_at(F.array_sort(F.transform("passages", lambda p: F.struct(
        (-p["similarity"]).alias("order"), p["license"].alias("license")))), 1)
    return found.select(
        "doc_id", F.when(F.size("passages") > 0, best["license"]).alias("license"),
        F.when(F.size("passages") > 0, -best["order"]).alias("similarity"),
        F.array_join(F.array_sort(F.array_distinct(F.col("passages.license"))), ",").alias("licenses"),
        F.transform("passages", lambda p: F.struct(p["start"], p["end"])).alias("spans"))
