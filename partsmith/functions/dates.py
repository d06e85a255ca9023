"""The ``short date`` rule: read many date spellings, print ``MM/dd/yyyy``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, strip

# A trailing time of day after a space: h:mm, optional :ss, optional AM/PM.
_TIME_OF_DAY = r"(?i) \d{1,2}:\d{2}(:\d{2})?( ?[AP]M)?$"
# English month abbreviations accepted by the MMM forms (matched ignoring case).
_MONTH = r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Two-digit years from this value up to 99 are 19xx; lower ones are 20xx.
CENTURY_PIVOT = 69

# Accepted forms, in the order they are tried: full-match guard, parse pattern.
DATE_FORMS = (
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{8}$", "yyyyMMdd"),
    (r"(?i)^\d{1,2}-" + _MONTH + r"-\d{4}$", "d-MMM-yyyy"),
    (r"(?i)^" + _MONTH + r" \d{1,2}, \d{4}$", "MMM d, yyyy"),
)


def parse_short_date(c: Column | str) -> Column:
    """Date named by the text, or null.

    The text is trimmed and a trailing time of day dropped; then the first
    form that matches fully and names a real calendar date wins.  ``M/d/yy``
    is read with an explicit century pivot.
    """
    s = F.regexp_replace(strip(_col(c)), _TIME_OF_DAY, "")
    candidates = []
    for guard, pattern in DATE_FORMS:
        text = s
        if "MMM" in pattern:
            # Month names are matched ignoring case, then title-cased to parse.
            text = F.initcap(s) if pattern == "MMM d, yyyy" else _title_month(s)
            candidates.append(F.when(s.rlike(guard), F.try_to_date(text, pattern)))
        else:
            candidates.append(F.when(s.rlike(guard), F.try_to_date(s, pattern)))
    two_digit = F.regexp_extract(s, r"^(\d{1,2})/(\d{1,2})/(\d{2})$", 3)
    widened = F.when(two_digit.cast("int") >= CENTURY_PIVOT, F.concat(F.lit("19"), two_digit)) \
        .otherwise(F.concat(F.lit("20"), two_digit))
    short_year = F.concat(F.regexp_extract(s, r"^(\d{1,2})/(\d{1,2})/", 1), F.lit("/"),
                          F.regexp_extract(s, r"^(\d{1,2})/(\d{1,2})/", 2), F.lit("/"), widened)
    candidates.insert(2, F.when(s.rlike(r"^\d{1,2}/\d{1,2}/\d{2}$"),
                                F.try_to_date(short_year, "M/d/yyyy")))
    return F.coalesce(*candidates)


def _title_month(s: Column) -> Column:
    """'5-jan-2024' -> '5-Jan-2024': capitalise the month of the d-MMM-yyyy form."""
    day = F.regexp_extract(s, r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$", 1)
    mon = F.regexp_extract(s, r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$", 2)
    year = F.regexp_extract(s, r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$", 3)
    return F.concat(day, F.lit("-"), F.initcap(mon), F.lit("-"), year)


def format_short_date(c: Column | str) -> Column:
    """The ``short date`` rule: the date as ``MM/dd/yyyy``, or null."""
    return F.date_format(parse_short_date(c), "MM/dd/yyyy")
