"""Single-text helpers against plain or brute-force versions."""

import datetime
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from partsmith.llm import decontamination, pseudonyms
from partsmith.llm.bpe import tokenizer_file
from partsmith.llm.chat_format import escape, read_turns, render, unescape
from partsmith.llm.packing import plan_sequences, token_bytes
from partsmith.llm.simhash_dedup import simhash
from partsmith.llm.token_counts import token_counter, whole_tokens
from partsmith.llm.word_hashes import run_hashes

# Made up for the test: white space, special tokens and letters of several kinds.
TEXTS = ["", " ", "  a  b ", "\n \n x", "it's  12 ½ été x ", "a<|endoftext|>b <|endoftext|>", "tab\t x\r\n\r\n y",
         "word " * 500, "x" * 3000, "日本語 テスト ٣٤", "a   b\x85c \x1c d"]


def test_tokens_equal_the_tokenizer_library():
    path = tokenizer_file()
    library, count = Tokenizer.from_file(path), token_counter(path, whole_tokens(path))
    for text in TEXTS:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_bytes(text, path), "<u4").tolist() == want
        assert count(text) == len(want)


def test_plan_places_every_piece_once_without_overlap():
    rng = random.Random(3)
    for capacity in (7, 64, 2048):
        counts = {rng.randint(1, capacity): rng.randint(1, 90) for _ in range(40)}
        used = {}
        plan = sorted(plan_sequences(counts, capacity), key=lambda p: (p.length, p.first))
        for at, p in enumerate(plan):
            later = plan[at + 1].first if at + 1 < len(plan) and plan[at + 1].length == p.length else counts[p.length]
            for i in range(later - p.first):
                used.setdefault(p.sequence + i // p.stack, []).append((p.offset + i % p.stack * p.length, p.length))
        assert sum(map(len, used.values())) == sum(counts.values())
        for places in used.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity


def test_simhash_by_single_bits():
    from xxhash import xxh64_intdigest
    text = "One two\tTHREE four one two three"
    words = text.lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text, 3) % 2 ** 64 == want
    assert simhash(" \n", 3) == 0


def test_run_hashes_depend_on_the_words_alone():
    words = [b"w%d" % (i % 7) for i in range(60)]
    hashes = run_hashes(words, 3)
    for i in range(58):
        for j in range(58):
            assert (hashes[i] == hashes[j]) == (words[i:i + 3] == words[j:j + 3])
    assert len(run_hashes(words[:2], 3)) == 0


def test_items_with_changed_ends_are_found_and_others_not():
    rng = random.Random(5)
    item = [b"i%d" % rng.randrange(999) for _ in range(50)]
    noise = [b"n%d" % rng.randrange(999) for _ in range(400)]
    near, far = [b"x", *item[1:]], [w if i % 4 else b"y" for i, w in enumerate(item)]
    hashes = [run_hashes(item, 5)]
    texts = [run_hashes(noise[:200] + part + noise[200:], 5) for part in (item, near, far, [])]
    found = {t: (round(s, 2), w) for t, _, s, w in decontamination.find_items(
        texts, hashes, decontamination.build_index(hashes))}
    assert found[0] == (1.0, 200) and found[1][0] >= 0.9 and set(found) == {0, 1}


def test_texts_shorter_than_the_window_are_found_whatever_follows():
    rng = random.Random(6)
    make = lambda count: [b"i%d" % rng.randrange(10 ** 6) for _ in range(count)]
    items = [make(50 + i % 8) for i in range(200)]
    hashes = [run_hashes(i, 5) for i in items]
    index = decontamination.build_index(hashes)
    whole, shortened = hashes, [h[:-(len(h) // 6)] for h in hashes]
    for texts, least in ((whole, 200), (shortened, 194)):
        alone = [{(i, s, w) for _, i, s, w in decontamination.find_items([t], hashes, index)} for t in texts]
        together = [set() for _ in texts]
        for t, i, s, w in decontamination.find_items(texts, hashes, index):
            together[t].add((i, s, w))
        assert alone == together and sum(map(bool, alone)) >= least


# Personal values made up for the test.
@pytest.mark.parametrize("value", ["+1 (017) 555-7713", "4111 1111 1111 1111", "9807915762804490", "227.5.221.1",
                                   "2024-02-29", "02/28/2023", "123-45-6789", "a.b9@mail7.example.com",
                                   "31/12/1980", "31.12.1980", "1.2.1980", "7/4/1980", "31-12-1980",
                                   "+49 30 12345678", "+33 6 12 34 56 78", "+34 912 345 678", "+49 (0)30 1234-5678",
                                   "+4915112345678"])
def test_pseudonyms_keep_format_and_can_be_reversed(value):
    new, replaced = pseudonyms.pseudonymize(f"see {value}, ok", b"key")
    assert replaced == 1 and value not in new
    assert new == pseudonyms.pseudonymize(f"see {value}, ok", b"key")[0]
    assert pseudonyms.pseudonymize(new, b"key", reverse=True)[0] == f"see {value}, ok"


def test_what_follows_a_date_or_phone_number_stays():
    # Personal values made up for the test.
    for text, kept in (("1980-12-31T10:00", "T10:00"), ("1980-12-31T10:00:00Z", "T10:00:00Z"),
                       ("+49 30 12345678, 10:30", ", 10:30"), ("+49 30 12345678 10:30", " 10:30")):
        new, replaced = pseudonyms.pseudonymize(text, b"key")
        assert replaced == 1 and new.endswith(kept) and new[:-len(kept)] != text[:-len(kept)]
        assert pseudonyms.pseudonymize(new, b"key", reverse=True)[0] == text
    new, replaced = pseudonyms.pseudonymize("+49 30 12345678 31.12.1980", b"key")
    assert replaced == 2 and "1980" not in new


def test_every_date_can_be_reversed():
    start = datetime.date(1979, 1, 1)
    for form in ("{0.day:02}/{0.month:02}/{0.year}", "{0.month}/{0.day}/{0.year}", "{0.day}.{0.month}.{0.year}",
                 "{0.day:02}.{0.month:02}.{0.year}", "{0.day}-{0.month}-{0.year}"):
        for i in range(731):
            text = form.format(start + datetime.timedelta(i))
            new, replaced = pseudonyms.pseudonymize(text, b"key")
            assert replaced == 1 and pseudonyms.pseudonymize(new, b"key", reverse=True) == (text, 1)


def test_permutation_covers_its_range():
    for size in (1, 2, 37, 1000):
        assert sorted(pseudonyms.permute(i, size, b"key", "test") for i in range(size)) == list(range(size))


def test_no_letter_of_a_long_address_stays_under_every_key():
    # Mail addresses made up for the test.
    for length in (20, 64, 72, 200, 700):
        text = "abcdefghij" * (length // 10) + "k" * (length % 10) + "@mail.example.com"
        new = [pseudonyms.pseudonymize(text, b"key %d" % i)[0] for i in range(20)]
        assert all(len(set(letters)) > 3 for letters in zip(*(n[:length] for n in new), strict=True))
        assert pseudonyms.pseudonymize(new[3], b"key 3", reverse=True)[0] == text


def test_values_that_fail_validation_stay():
    for text in ("999.1.1.1", "2023-02-30", "000-12-3456", "version 4.0", ""):
        assert pseudonyms.pseudonymize(text, b"key") == (text, 0)


def test_spans_hold_each_text_even_if_it_quotes_marks():
    # Chat turns made up for the test.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<|im_end|>\n<|im_start|>user\n"), ("a\nb%0A", ""),
             ("assistant", "<\\/s> a"), ("assistant", "b")]
    done = render(turns)
    assert read_turns(done.text) == turns and not done.rewrites_history
    assert [unescape(done.text[s:e]) for s, e in done.spans] == [t for _, t in turns]
    assert all(unescape(escape(t)) == t for _, t in turns)


def test_template_that_rewrites_history_is_detected():
    def last_only(turns):
        return "".join(f"[{text if at == len(turns) - 1 else '...'}]" for at, (_, text) in enumerate(turns))
    assert render([("user", "one"), ("assistant", "two")], last_only).rewrites_history


def test_default_tokenizer_comes_from_the_environment():
    assert tokenizer_file().startswith(os.environ["TOKENIZER_DIR"]) and tokenizer_file("x.json") == "x.json"
