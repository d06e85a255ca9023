"""Replacing personal numbers and dates by pseudonyms of the same format.

Each value is permuted by a keyed Feistel network within the values of its
format: a card number becomes another number with a valid check digit, a date
another date.  With the same key, equal values get equal pseudonyms in all
documents, so they stay linked, and the key's owner can reverse them.
"""

from __future__ import annotations

import bisect
import datetime
import functools
import hashlib
import hmac
import math
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.llm.tables import whole_text
from partsmith.session import read_table

ROUNDS = 10


def permute(value: int, size: int, key: bytes, kind: str, reverse: bool = False) -> int:
    """A keyed permutation of the numbers from 0 to ``size`` - 1.

    The halves of a slightly larger square are mixed in turn; a result outside
    the range is permuted again until it falls inside.
    """
    side = math.isqrt(size - 1) + 1 if size > 1 else 1
    # Eight bytes more than a half holds, so that all its values are about equally likely.
    width = max(16, (side.bit_length() + 7) // 8 + 8)

    def mixed(step: int, half: int) -> int:
        message = f"{kind}:{size}:{step}:{half}".encode()
        drawn = hmac.digest(key, message, hashlib.sha256)
        while len(drawn) < width:
            drawn += hmac.digest(key, message + f":{len(drawn)}".encode(), hashlib.sha256)
        return int.from_bytes(drawn[:width], "big")

    while True:
        left, right = divmod(value, side)
        if reverse:
            for step in reversed(range(ROUNDS)):
                left, right = (right - mixed(step, left)) % side, left
        else:
            for step in range(ROUNDS):
                left, right = right, (left + mixed(step, right)) % side
        value = left * side + right
        if value < size:
            return value


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), text)


def check_digit(digits: str) -> str:
    """The digit that completes a number under the Luhn rule."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _permuted_digits(digits: str, key: bytes, kind: str, reverse: bool) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, kind, reverse)).zfill(len(digits))


def card(text: str, key: bytes, reverse: bool = False) -> str | None:
    """Long account and card numbers; one with a valid check digit keeps having one."""
    digits = _digits(text)
    if not 13 <= len(digits) <= 19:
        return None
    body = digits[:-1]
    if check_digit(body) == digits[-1]:
        body = _permuted_digits(body, key, "card", reverse)
        return _refill(text, body + check_digit(body))
    # Other numbers are permuted among those without a valid check digit.
    wrong = (int(digits[-1]) - int(check_digit(body))) % 10 - 1
    code = permute(int(body) * 9 + wrong, 9 * 10 ** len(body), key, "account", reverse)
    body = str(code // 9).zfill(len(body))
    return _refill(text, body + str((int(check_digit(body)) + code % 9 + 1) % 10))


#: A country code: up to three digits that stand apart, or as many as the numbering plan gives it.
_COUNTRY = re.compile(r"\+(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")


def phone(text: str, key: bytes, reverse: bool = False) -> str | None:
    """Phone numbers; the country code stays, and so does the spacing."""
    country = _COUNTRY.match(text)
    head = country[0] if country else ""
    number = text[len(head):]
    digits = _digits(number)
    return head + _refill(number, _permuted_digits(digits, key, "phone", reverse)) if len(digits) >= 7 else None


def ip_address(text: str, key: bytes, reverse: bool = False) -> str | None:
    """IPv4 addresses with four parts from 0 to 255."""
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "ip", reverse)
    return ".".join(map(str, value.to_bytes(4, "big")))


def social_security_number(text: str, key: bytes, reverse: bool = False) -> str | None:
    """US social security numbers with an area, group and serial that are in use."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    code = permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, "ssn", reverse)
    return f"{areas[code // 9999 // 99]:03}-{code // 9999 % 99 + 1:02}-{code % 9999 + 1:04}"


@functools.cache
def _days(month_digits: int, day_digits: int, late: bool) -> list[int]:
    """Days from 1900 to 2099 whose month and day fit so many digits; ``late`` leaves out those up to the 12th."""
    first, last = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
    days = map(datetime.date.fromordinal, range(first, last + 1))
    return [d.toordinal() for d in days
            if d.month < 10 ** month_digits and d.day < 10 ** day_digits and (d.day > 12 or not late)]


def date(text: str, key: bytes, reverse: bool = False) -> str | None:
    """Dates from 1900 to 2099; they stay dates of the same form.

    Dates with dots start with the day.  Others that end with the year start
    with the month, or with the day if it is above 12; the latter are permuted
    among themselves, so that their form can still be told.
    """
    separator = re.search(r"\D", text)[0]
    parts = text.split(separator)
    late = len(parts[0]) < 4 and separator != "." and int(parts[0]) > 12
    order = (0, 1, 2) if len(parts[0]) == 4 else (2, 1, 0) if late or separator == "." else (2, 0, 1)
    year, month, day = (parts[i] for i in order)
    days = _days(len(month), len(day), late)
    try:
        old = datetime.date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    if not days[0] <= old <= days[-1]:
        return None
    new = datetime.date.fromordinal(days[permute(bisect.bisect_left(days, old), len(days), key, "date", reverse)])
    for i, value in zip(order, (new.year, new.month, new.day), strict=True):
        parts[i] = str(value).zfill(len(parts[i]))
    return separator.join(parts)


def characters(text: str, key: bytes, reverse: bool = False) -> str:
    """Each ASCII letter and digit becomes another of its kind, depending on all of them."""
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in map(_ascii, text)]
    starts = ["0" if c.isdigit() else "a" if c.islower() else "A" for c in text]
    code = 0
    for c, size, start in zip(text, sizes, starts, strict=True):
        code = code * size + (ord(c) - ord(start) if size > 1 else 0)
    code, out = permute(code, math.prod(sizes), key, "characters", reverse), []
    for c, size, start in reversed([*zip(text, sizes, starts, strict=True)]):
        code, digit = divmod(code, size)
        out.append(chr(ord(start) + digit) if size > 1 else c)
    return "".join(reversed(out))


def _ascii(c: str) -> str:
    return c if c.isascii() else " "


def email(text: str, key: bytes, reverse: bool = False) -> str:
    """Mail addresses; what follows the first part of the domain stays."""
    user, _, domain = text.partition("@")
    host, dot, rest = domain.partition(".")
    new = characters(f"{user}@{host}", key, reverse)
    return new + dot + rest


#: What personal values look like, and what permutes them; a value that a check refuses stays as it is.
KINDS: tuple[tuple[str, str, Callable[..., str | None]], ...] = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", email),
    ("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)", ip_address),
    ("date", r"(?<![\w/-])(?:\d{4}-\d{2}-\d{2}(?:(?=[Tt]\d{2})|(?![\w/-]))|\d{2}/\d{2}/\d{4}(?![\w/-])"
             r"|\d{1,2}/\d{1,2}/(?:19|20)\d{2}(?![\w/-])|(?<!\d\.)\d{1,2}\.\d{1,2}\.(?:19|20)\d{2}(?![\w/-]|\.\d))", date),
    ("ssn", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", social_security_number),
    ("card", r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)", card),
    ("phone", r"(?<!\w)(?:\+\d{1,3} )?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w)", phone),
    ("international", r"(?<![\w+])\+\d(?:[ ./-]?\(?\d\)?){7,14}(?!\w|[.:/-]\d)", phone),
    ("dashed_date", r"(?<![\w/-])\d{1,2}-\d{1,2}-(?:19|20)\d{2}(?![\w/-])", date),
)

_NUMBERS = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern, _ in KINDS[1:]))
_EMAIL = re.compile(KINDS[0][1])
_PERMUTE = {name: function for name, _, function in KINDS}


def pseudonymize(text: str, key: bytes, reverse: bool = False) -> tuple[str, int]:
    """(text with pseudonyms, how many values were replaced)."""
    replaced = 0

    def new(match: re.Match) -> str:
        nonlocal replaced
        value = _PERMUTE[match.lastgroup or "email"](match[0], key, reverse)
        replaced += value is not None
        return match[0] if value is None else value

    if "@" in text:
        text = _EMAIL.sub(new, text)
    if re.search(r"\d", text):
        text = _NUMBERS.sub(new, text)
    return text, replaced


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced`` of every row, with personal values replaced.

    Null text counts as empty.  Texts without personal values stay as they are.
    """
    secret = key.encode()

    @F.pandas_udf("text string, n_replaced int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymize(t, secret) for t in texts], columns=["text", "n_replaced"])

    return docs.select("doc_id", replace(whole_text()).alias("new")).select("doc_id", "new.text", "new.n_replaced")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal values.

    The key comes from the setting ``partsmith.pseudonym.key``; without it, a
    public example key is used, which protects nobody.
    """
    key = spark.conf.get("partsmith.pseudonym.key", "example key")
    return pseudonymize_documents(read_table(spark, tables_dir, "documents"), key)
