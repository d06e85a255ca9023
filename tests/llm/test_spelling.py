"""Words one edit apart against a comparison of all pairs."""

import random

import pytest

from partsmith.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] or len(a) == len(b) and a[same + 1:] == b[same + 1:])


@pytest.mark.parametrize("crowded", [3, 1000])
def test_near_words_equal_all_pairs(spark, crowded):
    rng = random.Random(crowded)
    words = sorted({"".join(rng.choices("aabé漢", k=rng.randint(1, 8))) for _ in range(700)} | {"x" * 400, "x" * 401})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n bigint")
    want = sorted((a, b, j) for a in words for j, b in enumerate(words) if one_edit(a, b))
    assert sorted(map(tuple, spelling.near_words(table, crowded).collect())) == want


def test_forms_lead_to_the_root(spark):
    # Misspelled words made up for the test.
    texts = ["Colour, COLOUR " * 75, "color " * 30, "colr " * 5, "colours " * 5 + "tie-a " * 9, None, "", "été " * 5 + "rare", "tieb " * 9]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    words = spelling.document_words(docs)
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_spellings(words, least_letters=3).collect()}
    assert got == {"colour": (None, "colour", 150, 2, None), "color": ("colour", "colour", 30, 2, 150),
                   "colr": ("color", "colour", 5, 1, 30), "colours": ("colour", "colour", 5, 1, 150),
                   "tie": (None, "tie", 9, 1, None), "tieb": (None, "tieb", 9, 1, None), "été": (None, "été", 5, 0, None)}
    assert spelling.spelling_variants(docs.where("doc_id < 0")).isEmpty()
