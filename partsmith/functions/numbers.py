"""Numeric and identifier column rules.

Numbers are read from text by one strict pattern: optional sign, digits with
an optional point and fraction (or a point and digits), and an optional
exponent.  Text outside it (currency signs, ``12f``, ``inf``, ``nan``) does not
parse.  Whole parts are taken from the text itself, so they may have any
number of digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, strip

# A decimal number: sign, digits with optional fraction or a bare fraction, exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Accounting negative: '(' optional '$', digits and commas, '.', two digits, ')'.
ACCOUNTING_NEGATIVE = r"(?U)^\(\$?[\d,]+\.\d{2}\)$"
# Larger exponents don't count as numbers: a few characters must not become a huge text.
MOST_ZEROS = 1_000
# Width of padded item ids.
ID_WIDTH = 9


def _to_decimal(s: Column) -> Column:
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("decimal(38,18)"))


def _without_exponent(s: Column) -> Column:
    """The number's sign and whole digits, its decimal point moved by the exponent."""
    whole, fraction = F.regexp_extract(s, "^[+-]?([0-9]*)", 1), F.regexp_extract(s, r"\.([0-9]*)", 1)
    exponent = F.regexp_extract(s, "[eE](.*)", 1).try_cast("int")
    moved = F.concat(whole, fraction, F.repeat(F.lit("0"), F.when(exponent <= MOST_ZEROS, exponent)))
    return F.concat(F.regexp_extract(s, "^-?", 0), F.substring(moved, F.lit(1), F.length(whole) + exponent))


def whole_part(c: Column | str) -> Column:
    """Text of the trimmed number truncated toward zero, without leading zeros.

    Null if the text is no number, or if its exponent is above ``MOST_ZEROS``.
    """
    s = strip(_col(c))
    s = F.when(s.rlike(NUMBER_PATTERN), F.when(s.rlike("[eE]"), _without_exponent(s)).otherwise(s))
    digits = F.regexp_extract(s, r"^[+-]?0*([0-9]*)", 1)
    return F.when(digits == "", "0").when(s.startswith("-"), F.concat(F.lit("-"), digits)).otherwise(digits)


def parse_decimal(c: Column | str) -> Column:
    """Decimal value of the trimmed text, or null when it is not a number."""
    return _to_decimal(strip(_col(c)))


def parse_integer(c: Column | str) -> Column:
    """Trimmed text read as a number and truncated toward zero; null if unreadable
    or outside the signed 64-bit range."""
    return whole_part(c).try_cast("bigint")


def parse_whole_number(c: Column | str) -> Column:
    """The ``whole number`` rule: drop commas, parse, truncate; 0 by default."""
    return F.coalesce(parse_integer(F.regexp_replace(_col(c), ",", "")), F.lit(0).cast("bigint"))


def coerce_whole_number(c: Column | str) -> Column:
    """The chained ``whole number`` keyword: parse without removing commas."""
    return F.coalesce(parse_integer(c), F.lit(0).cast("bigint"))


def zero_pad(c: Column | str, width: int = ID_WIDTH) -> Column:
    """Left-pad text with zeros to ``width``; a leading sign stays first.

    Text of ``width`` or more characters is returned whole, never cut.
    """
    # All zeros are put in, then those that aren't needed go: the text occurs
    # only once, so that the expressions padded with this stay small.
    filled = F.regexp_replace(_col(c), "^([+-]?)", "$1" + "0" * width)
    spare = rf"^(?:([+-])0{{0,{width}}}(?=(?s:.{{{width - 1}}}))|0{{0,{width}}}(?=(?s:.{{{width}}})))"
    return F.regexp_replace(filled, spare, "$1")


def pad_text_id(c: Column | str) -> Column:
    """The chained ``pad to 9`` keyword: zero-pad any text, without parsing."""
    return zero_pad(c, ID_WIDTH)


def pad_numeric_id(c: Column | str) -> Column:
    """The ``pad9`` rule: parse, truncate, drop the sign, pad to nine digits.

    Null or unreadable values give ''.
    """
    digits = F.regexp_replace(whole_part(c), "-", "")
    return F.coalesce(zero_pad(digits, ID_WIDTH), F.lit(""))


def strip_float_suffix(c: Column | str) -> Column:
    """The ``tono`` rule: trim and drop a '.0' that follows only digits.

    Null or 'nan' in any case gives ''.
    """
    s = strip(_col(c))
    return (F.when(s.isNull() | (F.lower(s) == "nan"), F.lit(""))
            .otherwise(F.regexp_replace(s, r"(?U)^(\d+)\.0$", "$1")))


def parse_price(c: Column | str) -> Column:
    """The ``price`` rule: accounting negatives, '$' and ',' removed, cents.

    '(1.50)' with exactly two decimals is negative.  Rounds half to even on
    the decimal value.  Null, 'nan' and unreadable text give 0.0.
    """
    s = strip(_col(c))
    negated = F.when(s.rlike(ACCOUNTING_NEGATIVE),
                     F.concat(F.lit("-"), F.regexp_replace(s, r"^\(|\)$", ""))).otherwise(s)
    bare = F.translate(negated, "$,", "")
    value = F.bround(_to_decimal(bare), 2).cast("double")
    large = F.when(bare.rlike(NUMBER_PATTERN), bare.try_cast("double"))  # beyond the decimal type, cents don't matter
    return F.coalesce(value, large, F.lit(0.0))
