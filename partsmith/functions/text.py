"""Text column rules, all built from JVM-side expressions.

Every function maps a ``Column`` to a ``Column`` and keeps null as null unless
its rule names a default.  Regular expressions use Java syntax; ``(?U)`` turns
on Unicode character classes where a rule speaks of Unicode letters, digits or
whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace (tabs, line breaks, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Anything but a Unicode letter, a Unicode digit, '_' or whitespace.
_PUNCTUATION = r"(?U)[^\p{L}\p{N}_\s]"
# Stop words removed from descriptions, as whole words in any case.
STOP_WORDS = ("the", "a", "an", "and", "or", "in")
# A word is a maximal run of letters, digits and underscores.
_STOP_WORD_PATTERN = (r"(?iU)(?<![\p{L}\p{N}_])(?:" + "|".join(STOP_WORDS)
                      + r")(?![\p{L}\p{N}_])")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def format_text(c: Column | str) -> Column:
    """The ``text`` rule: the value as text, without surrounding whitespace."""
    return strip(_col(c).cast("string"))


def lowercase(c: Column | str) -> Column:
    """The chained ``lowercase`` keyword: Unicode default lower-casing."""
    return F.lower(_col(c))


def keep_alnum(c: Column | str) -> Column:
    """The chained ``alnum`` keyword: keep ASCII letters, digits, '+' and '='."""
    return F.regexp_replace(_col(c), r"[^A-Za-z0-9+=]", "")


def model_key(c: Column | str) -> Column:
    """Model-number key: lower-cased, keeping ASCII a-z, 0-9, '+' and '='."""
    return F.regexp_replace(F.lower(_col(c)), r"[^a-z0-9+=]", "")


def manufacturer_key(c: Column | str) -> Column:
    """Manufacturer key: ASCII letters and digits only, lower-cased."""
    return F.lower(F.regexp_replace(_col(c), r"[^A-Za-z0-9]", ""))


def _collapse_and_unpunctuate(c: Column) -> Column:
    stripped = strip(c)
    collapsed = F.regexp_replace(stripped, r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, _PUNCTUATION, "")


def clean_part_number(c: Column | str) -> Column:
    """Clean a part number: strip, collapse whitespace, drop punctuation, lower.

    Unicode letters and digits and '_' stay.  Removal may leave two spaces
    side by side; they are kept.
    """
    return F.lower(_collapse_and_unpunctuate(_col(c)))


def clean_manufacturer(c: Column | str) -> Column:
    """Clean a manufacturer name with the part-number steps."""
    return clean_part_number(c)


def clean_description(c: Column | str) -> Column:
    """Clean a description: the part-number steps plus removal of stop words.

    The words the, a, an, and, or, in go in any case once punctuation is gone;
    the spaces around them stay.
    """
    no_punct = _collapse_and_unpunctuate(_col(c))
    return F.lower(F.regexp_replace(no_punct, _STOP_WORD_PATTERN, ""))
