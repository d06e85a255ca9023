"""Phrases and tries against plain counts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from partsmith.llm import double_array, phrases


def plain_collocations(rows, least, per_language):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    covered = {(lang, w[i:j]) for (lang, w), a in often.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
               if j - i < len(w) and often[lang, w[i:j]] <= a}
    found = {}
    for (lang, w), a in often.items():
        if (lang, w) not in covered:
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k in range(1, len(w))
                                 for l, r in [(counts[lang, w[:k]], counts[lang, w[k:]])])
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, totals[lang], -score) for lang, all_found in found.items()
                  for rank, (score, a, p, l, r) in enumerate(sorted(all_found)[:per_language], 1))


def test_trie_counts_equal_a_search():
    rng = random.Random(5)
    strings = sorted({"".join(rng.choices("ab é", k=rng.randint(1, 7))).encode() for _ in range(400)})
    text = "".join(rng.choices("ab é", k=5000)).encode() + b"\n"
    data = np.frombuffer(text, np.uint8)
    got = double_array.build(strings).count(data, np.arange(len(data)), np.ones(len(data), bool), len(strings))
    assert got.tolist() == [sum(text.startswith(s, i) for i in range(len(text))) for s in strings]
    many = sorted(f"{i:x}".encode() for i in range(60_000))
    trie = double_array.build(many)
    line = np.frombuffer(b" ".join(many) + b"\n", np.uint8)
    ends = np.flatnonzero(line <= 32)
    assert (trie.count(line, np.append(0, ends[:-1] + 1), line <= 32, len(many)) == 1).all()


@pytest.mark.parametrize("at_once", [40, 10_000])
def test_collocations_equal_plain_counts(spark, at_once):
    rng = random.Random(6)
    words = ["The", "cat", "sat", "é.", "on", "a", "MAT,", "\tx", "\x01", "oft\n", "zz top", "à"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(words, weights=range(1, 13), k=rng.randint(0, 60))))
            for _ in range(300)] + [("en", None), ("xx", ""), (None, " , "), ("en", "the cat sat on a mat " * 3000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    got = phrases.find_collocations(docs, least=8, per_language=50, at_once=at_once)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 8, 50)
    assert phrases.find_collocations(docs.where("n = 0")).isEmpty()


def test_few_rows_hold_the_counts_and_each_phrase_is_sent_by_few_tasks(spark):
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 300_000, np.uint64) << np.uint64(1)
    often = np.repeat(hashes[:50], 3)
    packed = [phrases.pack_counts(part, 4) for part in (hashes, often[:80], often[80:])]
    assert packed[0].num_rows == 1 << phrases.SHARE_BITS
    rows = spark.createDataFrame(pa.Table.from_batches(packed))
    found = phrases.FrequentRuns().with_bits(
        rows.groupBy("share").applyInArrow(lambda t: phrases.frequent_bits(t, 4), "share int, bits binary"))
    assert found.may_hold(hashes[:50]).all() and found.may_hold(hashes[50:]).sum() < 10

    words = [f"w{i}" for i in range(40)]
    docs = [("en", " ".join(random.Random(i).sample(words, 40)) + f" {i}") for i in range(800)]
    texts = spark.createDataFrame(docs, "lang string, text string").repartition(20)
    told = spark.sparkContext.broadcast(phrases.frequent_runs(texts, 100, 1).table)
    first = phrases._find_phrases(texts.where("pmod(xxhash64(text), 16) = 0"), told, 1, np.empty(0, np.uint64)).toPandas()
    assert len(first) == 40
    assert phrases._find_phrases(texts, told, 1, np.sort(first["run"].to_numpy().view(np.uint64))).isEmpty()


def test_query_equals_plain_counts(spark, small_tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("lang", "text").collect()]
    got = sorted(map(tuple, phrases.phrase_collocations(spark, small_tables).collect()))
    assert got == plain_collocations(rows, 100, 2000) and len(got) > 50
