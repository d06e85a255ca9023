"""Address parts by first-match patterns.

Each part is the leftmost match of its own pattern in the whole address, so
the parts are independent: the city is the first run of capitalized words,
which is usually the street name, and a five-digit house number counts as a
ZIP code.  A miss gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col, strip

# The 50 US state codes and DC.
STATE_CODES = (
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO "
    "MT NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC"
).split()

# A capitalized word: one ASCII capital, then ASCII lower-case letters.
_CAP_WORD = r"[A-Z][a-z]+"
STREET_PATTERN = r"(?U)\d+\s" + _CAP_WORD + r"\s" + _CAP_WORD
CITY_PATTERN = r"(?U)" + _CAP_WORD + r"(?:\s" + _CAP_WORD + r")*"
STATE_PATTERN = r"(?U)\b(?:" + "|".join(STATE_CODES) + r")\b"
ZIP_PATTERN = r"(?U)\b\d{5}(?:-\d{4})?\b"


def street(c: Column | str) -> Column:
    """House number and two capitalized words."""
    return F.regexp_substr(_col(c), F.lit(STREET_PATTERN))


def city(c: Column | str) -> Column:
    """The first run of capitalized words."""
    return F.regexp_substr(_col(c), F.lit(CITY_PATTERN))


def state(c: Column | str) -> Column:
    """The first upper-case US state code between word boundaries."""
    return F.regexp_substr(_col(c), F.lit(STATE_PATTERN))


def zip_code(c: Column | str) -> Column:
    """The first 5 or 5+4 digit run between word boundaries."""
    return F.regexp_substr(_col(c), F.lit(ZIP_PATTERN))


def address_parts(c: Column | str) -> dict[str, Column]:
    """All four parts, keyed by output column name."""
    return {"street": street(c), "city": city(c), "state": state(c), "zip_code": zip_code(c)}


# The end of an address: a state code, white space and a ZIP code.
ENDING_PATTERN = r"(?U)\b(" + "|".join(STATE_CODES) + r")\s+[0-9]{5}(?:-[0-9]{4})?$"


def delivery_state(c: Column | str) -> Column:
    """The state code before the ZIP code that ends the address, or null."""
    return F.nullif(F.regexp_extract(strip(_col(c)), ENDING_PATTERN, 1), F.lit(""))


def delivery_city(c: Column | str) -> Column:
    """The upper-cased name between the street's last comma or line break and the state, or null.

    A part that holds a digit is no city.
    """
    rest = F.regexp_replace(F.regexp_replace(strip(_col(c)), ENDING_PATTERN, ""), r"(?U)[,\s]+$", "")
    name = F.upper(F.regexp_replace(strip(F.regexp_substr(rest, F.lit(r"[,\n\r][^,\n\r]*$"))), r"(?U)^,\s*|\s+", " "))
    return F.when(~name.rlike("[0-9]"), F.nullif(F.ltrim(name), F.lit("")))
