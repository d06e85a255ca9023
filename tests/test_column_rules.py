"""Column rules on small hand-made values, including odd ones."""

from conftest import values

from partsmith.functions import address, dates, numbers, text


def test_format_text_strips_unicode_space(spark):
    assert values(spark, text.format_text, ["  a b\t", " x　", "   ", None]) == ["a b", "x", "", None]


def test_whole_number(spark):
    got = values(spark, numbers.parse_whole_number,
                 ["1,234.9", "-12.9", "1e2", " 7 ", "12f", "N/A", "", None, "inf", "99999999999999999999"])
    assert got == [1234, -12, 100, 7, 0, 0, 0, 0, 0, 0]


def test_coerce_whole_number_keeps_commas_unreadable(spark):
    assert values(spark, numbers.coerce_whole_number, ["12.9", "1,234", "1e2", None]) == [12, 0, 100, 0]


def test_pad_numeric_id(spark):
    got = values(spark, numbers.pad_numeric_id, ["123.9", "-12", "1234567890", "1,234", None, "NaN", " 5 "])
    assert got == ["000000123", "000000012", "1234567890", "", "", "", "000000005"]


def test_pad_text_id(spark):
    got = values(spark, numbers.pad_text_id, ["12", "-12", "+7", "", "1234567890", " 1", None])
    assert got == ["000000012", "-00000012", "+00000007", "000000000", "1234567890", "0000000 1", None]


def test_strip_float_suffix(spark):
    got = values(spark, numbers.strip_float_suffix, [" 123.0 ", "007.0", "12.00", "-5.0", "N/A", "NaN", None])
    assert got == ["123", "007", "12.00", "-5.0", "N/A", "", ""]


def test_parse_price(spark):
    got = values(spark, numbers.parse_price,
                 ["($1,234.50)", "-$5", "free", "(12.5)", "2.675", "0.125", "nan", None, "$1,234.50", "1e3"])
    assert got == [-1234.5, -5.0, 0.0, 0.0, 2.68, 0.12, 0.0, 0.0, 1234.5, 1000.0]


def test_keys(spark):
    assert values(spark, text.model_key, [" AB-12 +x= ", "Ｘ１é", None]) == ["ab12+x=", "", None]
    assert values(spark, text.manufacturer_key, ["A+B Tools, Inc.", "Société"]) == ["abtoolsinc", "socit"]
    assert values(spark, text.keep_alnum, ["Ab-1+=_/é"]) == ["Ab1+="]


def test_clean_part_number(spark):
    got = values(spark, text.clean_part_number, ["  AB-12/x  y ", "A - B", "É_1", "１２", None])
    assert got == ["ab12x y", "a  b", "é_1", "１２", None]


def test_clean_description_removes_stop_words(spark):
    got = values(spark, text.clean_description, ["The Cable, in a Box", "in-line anchor", "AND", "bandit"])
    assert got == [" cable   box", "inline anchor", "", "bandit"]


def test_short_date_forms(spark):
    got = values(spark, dates.format_short_date,
                 ["2024-01-05", "1/5/2024", "1/5/24", "1/5/99", "20240105", "5-Jan-2024", "5-jan-2024",
                  "Jan 5, 2024", "2024/1/5", "2024-01-05 13:45", "1/5/2024 1:45 PM",
                  "2024-02-30", "13/1/2024", "45296", "junk", "", None])
    assert got == ["01/05/2024"] * 3 + ["01/05/1999"] + ["01/05/2024"] * 7 + [None] * 6


def test_address_parts_first_match(spark):
    a = "12 Oak Street Springfield IL 62704-1234"
    assert values(spark, address.street, [a, "unknown", None]) == ["12 Oak Street", None, None]
    assert values(spark, address.city, [a]) == ["Oak Street Springfield"]
    assert values(spark, address.state, [a, "ILX 5"]) == ["IL", None]
    assert values(spark, address.zip_code, [a, "12345 Main St", "123456"]) == ["62704-1234", "12345", None]


def test_zero_padding_equals_zfill(spark):
    texts = ["", "-", "+1", "-12", "12", "0012", "00000000012", "-00000012", "-000000012", "123456789", "-12345678",
             "a\nb", "é😀", "😀" * 9, "1-2", None]
    assert values(spark, numbers.zero_pad, texts) == [t if t is None else t.zfill(9) for t in texts]
