"""Scalar column expressions used across the warehouse.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sex codes of the member summary and their decoded letters.
SEX_CODES = {"1": "M", "2": "F"}

# Null tokens accepted by the landing and CSV loaders, besides the empty string.
NULL_TOKENS = ("NA", "null", "NULL")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_packed_date(c: str | Column) -> Column:
    """Packed ``yyyyMMdd`` integer or text to a date.

    Only text of exactly eight digits that forms a real calendar date is
    accepted; anything else (seven digits, month 13, Feb 29 of a common year,
    negative numbers) gives NULL rather than an error.
    """
    s = col_(c).cast("string")
    return F.when(s.rlike("^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def decode_values(c: str | Column, mapping: dict[str, str]) -> Column:
    """Map codes to labels; codes outside the mapping (and NULL) give NULL."""
    c = col_(c)
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, label) if out is None else out.when(c == code, label)
    return out


def indicator_flag(c: str | Column) -> Column:
    """A 1/2 indicator as a boolean: true only for 1, false otherwise, never NULL."""
    return col_(c).try_cast("int").eqNullSafe(F.lit(1))


def count_flags(cols: Iterable[str | Column]) -> Column:
    """Number of true boolean columns in a row."""
    total = F.lit(0)
    for c in cols:
        total = total + F.when(col_(c), 1).otherwise(0)
    return total.cast("int")


def age_in_years(birth: str | Column, as_of_year: int) -> Column:
    """Calendar-year difference between a fixed year and the birth year."""
    return (F.lit(as_of_year) - F.year(col_(birth))).cast("int")


def completed_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years completed from ``birth`` to ``on`` (a birthday on the day counts)."""
    b, d = col_(birth), col_(on)
    had_birthday = (F.month(d) > F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) >= F.dayofmonth(b))
    )
    return (F.year(d) - F.year(b) - F.when(had_birthday, 0).otherwise(1)).cast("int")


def gap_days(discharge: str | Column, next_admission: str | Column) -> Column:
    """Days from discharge to the next admission when it is later, else NULL."""
    d, n = col_(discharge), col_(next_admission)
    return F.when(n > d, F.datediff(n, d))


def flag_readmission(discharge: str | Column, next_admission: str | Column,
                     lo: int = 1, hi: int = 30) -> Column:
    """True when the next admission falls ``lo``..``hi`` days after discharge; never NULL."""
    return F.coalesce(gap_days(discharge, next_admission).between(lo, hi), F.lit(False))


def flag_overlap(discharge: str | Column, next_admission: str | Column) -> Column:
    """True when the next admission is on or before the discharge; never NULL."""
    return F.coalesce(col_(next_admission) <= col_(discharge), F.lit(False))


def month_bucket(c: str | Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(col_(c), "month")


def safe_rate(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double") * F.lit(100.0), col_(den).cast("double"))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def count_when(cond: Column) -> Column:
    """Rows meeting ``cond``; NULL on empty input, like ``SUM(IFF(cond, 1, 0))``."""
    return F.sum(F.when(cond, 1).otherwise(0))


def normalize_code(c: str | Column) -> Column:
    """Diagnosis code upper-cased with spaces and dots removed; empty gives NULL."""
    n = F.regexp_replace(F.upper(col_(c)), "[ .]", "")
    return F.when(n != "", n)


def npi_is_valid(c: str | Column) -> Column:
    """National provider identifier check: ten ASCII digits passing the Luhn
    check over the prefix 80840 followed by the ten digits."""
    c = col_(c)
    digits = F.concat(F.lit("80840"), c)
    # Luhn over a 15-digit string: positions counted from the right, every
    # second digit (from the rightmost check digit's neighbour) is doubled.
    terms = []
    for i in range(15):
        d = F.substring(digits, 15 - i, 1).try_cast("int")
        if i % 2 == 1:
            dd = d * 2
            terms.append(F.when(dd > 9, dd - 9).otherwise(dd))
        else:
            terms.append(d)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.coalesce(F.when(c.rlike("^[0-9]{10}$"), (total % 10) == 0), F.lit(False))
