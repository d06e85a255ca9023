"""SQL text fragments shared by the reference SQL of the jobs.

The jobs' reference SQL states each result in DuckDB's dialect over the
tables registered under their own names; tests run it and compare.  These
fragments spell the column rules once: ``{x}`` is the argument.
"""

# One Unicode white-space character (tabs, line breaks, no-break and other spaces).
WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
# Strip surrounding white space.
STRIP = "regexp_replace({x}, '^" + WS + "+|" + WS + "+$', '', 'g')"
# A decimal number: sign, digits with optional fraction or a bare fraction, exponent.
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Trimmed text read as a decimal, or null.
NUM = ("(CASE WHEN regexp_full_match(" + STRIP + ", '" + NUMBER + "') "
       "THEN try_cast(" + STRIP + " AS DECIMAL(38,18)) END)")
# Truncated toward zero as a 64-bit integer, or null.
INT = "try_cast(trunc(" + NUM + ") AS BIGINT)"
# Zero-pad text to 9 characters, a leading sign staying in front; longer text stays.
ZFILL = ("(CASE WHEN {x} IS NULL THEN NULL WHEN length({x}) >= 9 THEN {x} "
         "WHEN substring({x}, 1, 1) IN ('+', '-') THEN substring({x}, 1, 1) || lpad(substring({x}, 2), 8, '0') "
         "ELSE lpad({x}, 9, '0') END)")

# Clean a part number or name: strip, collapse white space, keep letters,
# digits, '_' and spaces, lower-case.
CLEAN_TEXT = ("lower(regexp_replace(regexp_replace(" + STRIP + ", '" + WS + "+', ' ', 'g'), "
              "'[^\\p{L}\\p{N}_ ]', '', 'g'))")
# CLEAN_TEXT, then the whole words the, a, an, and, or, in removed.
CLEAN_DESCRIPTION = ("CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split("
                     + CLEAN_TEXT + ", ' '), lambda t: CASE WHEN t IN ('the', 'a', 'an', 'and', 'or', 'in') "
                     "THEN '' ELSE t END), ' ') END")


def fill(fragment: str, x: str) -> str:
    """The fragment applied to the SQL expression ``x``."""
    return fragment.replace("{x}", x)
