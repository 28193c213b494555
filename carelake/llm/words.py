"""Words of a text, hashed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: str) -> Column:
    """The text column with A-Z lower-cased and all else as it is."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def word_hashes(text: str) -> Column:
    """Hash of each word: runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased."""
    words = F.array_remove(F.split(lower_ascii(text), _BETWEEN_WORDS), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))
