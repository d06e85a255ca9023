"""Table operators on small tables with nulls, empty texts, ties, repeated rows and clashing columns."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from partsmith.llm import (decontamination, exact_dedup, license_scan, packing, pseudonyms, quality, simhash_dedup,
                           token_counts, toxicity)
from partsmith.llm.conversation_digests import digest_conversations
from partsmith.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, file string, length int"
PASSAGE = " ".join(f"p{i}" for i in range(40))


@pytest.fixture(scope="module")
def rows():
    long = " ".join(f"w{i % 997}" for i in range(30_000))
    texts = [None, "", "same text here", "same text here", "same text here ", long, f"before {PASSAGE} after",
             "Released under the MIT License.", "x", "call +1 (555) 123-4567"]
    return [(i, t, "en", "s", len(t or ""), "f", 1) for i, t in enumerate(texts)] + [
        (3, "same text here", "en", "s", 14, "f", 1), (None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_exact_copies(docs):
    got = exact_dedup.find_exact_copies(docs).collect()
    assert len(got) == 12 and sum(r["kept"] for r in got) == 9
    assert {(r["keep_id"], r["group_size"]) for r in got if r["doc_id"] in (2, 3)} == {(3, 3)}
    assert {r["keep_id"] for r in got if r["doc_id"] in (0, 1)} == {1}


def test_different_texts_with_one_digest_stay_apart(docs):
    weak = exact_dedup.find_exact_copies(docs, digest=lambda text: F.unhex(F.lit("00"))).select("doc_id", "keep_id", "group_size")
    sound = exact_dedup.find_exact_copies(docs).select("doc_id", "keep_id", "group_size")
    assert sorted(map(str, weak.collect())) == sorted(map(str, sound.collect()))


def test_more_arrivals_meet_stored_digests(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for doc_id in (7, 5):
        spark.createDataFrame([(doc_id, "f", doc_id, b"d")], exact_dedup.DIGEST_SCHEMA).write.mode("append").parquet(landing)
        row = exact_dedup.update_digest_state(spark, landing, state).first()
    assert row["copies"] == 2 and row["keeper"]["doc_id"] == 7


@pytest.mark.parametrize("bucket_rows", [1_000_000, 3])
def test_linked_fingerprints_equal_all_pairs(spark, bucket_rows):
    rng = random.Random(1)
    start = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for p in start for _ in range(4)})
    table = spark.createDataFrame([(p - 2 ** 64 if p >= 2 ** 63 else p, i) for i, p in enumerate(prints)],
                                  "fingerprint bigint, id bigint")
    got = {r["node"]: r["component"] for r in connected_components(
        simhash_dedup.link_fingerprints(table, 3, bucket_rows)).collect()}
    want = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    want[i] = want[j] = min(want[i], want[j])
    assert [got.get(i, i) for i in range(len(prints))] == want


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (200, 200)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_near_duplicates_keep_one(docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got[0] == got[1] == 0 and got[2] == got[3] == got[4] == 2 and got[5] == 5
    assert simhash_dedup.drop_near_duplicates(docs).columns == docs.columns


def test_contaminated_documents(spark, docs):
    items = spark.createDataFrame([(9, PASSAGE), (8, None), (7, "too short")], "item_id bigint, text string")
    assert [r[:3] for r in decontamination.find_contamination(docs, items).collect()] == [(6, 9, 1.0)]
    assert decontamination.drop_contaminated(docs, items).count() == 11


def test_rows_are_dropped_whatever_their_ids(spark, tmp_path):
    other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "qr")
    rows = [(None, PASSAGE), (5, PASSAGE), (5, other), (None, third), (None, third), (3, PASSAGE)]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    order = lambda found: sorted(map(tuple, found.collect()), key=str)
    assert order(simhash_dedup.drop_near_duplicates(docs)) == sorted([(3, PASSAGE), (5, other), (None, third)], key=str)
    items = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    assert order(decontamination.drop_contaminated(docs, items)) == sorted([(5, other), (None, third), (None, third)], key=str)


def test_packed_pieces_give_back_the_texts(docs, rows):
    from tokenizers import Tokenizer
    packed = packing.pack_documents(docs, capacity=512)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 512").isEmpty()
    pieces = sorted((r["piece"], bytes(r["token_ids"])) for r in packed.where("doc_id = 5").collect())
    library = Tokenizer.from_file(packing.tokenizer_file())
    want = library.encode(rows[5][1], add_special_tokens=False).ids + [0]
    assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == want
    assert all(len(p) == 4 * 512 for _, p in pieces[1:])
    assert packing.packed_sequences(packed).count() == packed.select("sequence_id").distinct().count()


def test_licenses_and_counts_and_personal_data(docs):
    scanned = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert [(s["label"], s["first_word"]) for s in scanned[7]["spans"]] == [("mit", 3)]
    assert scanned[0]["n_words"] == 0 and scanned[5]["n_words"] == 30_000 and not scanned[5]["spans"]
    assert token_counts.count_tokens(docs).where("n_tokens = 0").count() == 2
    changed = pseudonyms.pseudonymize_documents(docs, "key").where("n_replaced > 0").collect()
    assert [r["doc_id"] for r in changed] == [9]


def test_notices_with_one_word_changed_keep_their_label(spark):
    # Licence notices with a word replaced or left out, made up for the test.
    texts, want = [], []
    for notice, label in license_scan.NOTICES:
        words, version = notice.split(), license_scan.VERSION_WORDS.get(label, "").split()
        for at, word in enumerate(words):
            # "gnu general public license" is a licence of its own.
            if word not in version and word != "lesser":
                texts += [" ".join(["so", *words[:at], *other, *words[at + 1:], "end"]) for other in (["zzz"], [])]
                want += [label] * 2
    texts += ["licensed under CC BY 4.0", "licensed under the Apache License, Version 1.0",
              "this work is licensed under the GNU General Public License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: {s["label"] for s in r["spans"]} for r in license_scan.scan_licenses(docs).collect()}
    assert [(t, w) for i, (t, w) in enumerate(zip(texts, want, strict=False)) if w not in got[i]] == []
    assert [got[i] for i in range(len(want), len(texts))] == [{"cc-by"}, {"apache"}, {"gpl"}]


def _labelled(spark):
    # Abusive and junk texts made up for the test.
    rng = random.Random(2)
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(500)}" for _ in range(30)]
        if toxic := i % 4 == 0:
            words[5:5] = ["you", rng.choice(["idiot", "zorkish"])]
        good = i % 3 > 0
        rows.append((i, " ".join(words) if good else " %%% ".join(words), "en", f"s{i % 3}", 200, int(toxic), int(good)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                       "toxic int, quality int")


def test_classifiers_on_held_out_documents(spark, docs):
    rows = _labelled(spark)
    fit, held_out = rows.where(~toxicity.is_held_out(F.col("doc_id"))), rows.where(toxicity.is_held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(held_out, toxicity.fit_toxicity(rows, fit))
    assert scored.where("(score >= 0.5) <> (document.toxic = 1)").count() <= 2
    model = quality.fit_quality(rows, fit)
    graded = quality.score_quality(held_out, model).join(held_out, "doc_id")
    assert graded.where("(score >= 0.5) <> (quality = 1)").count() <= 2
    odd = quality.score_quality(docs, model).collect()  # null, empty and very long texts, null page data, a repeated id
    assert len(odd) == 12 and all(0 <= value <= 1 for r in odd for value in r[1:])
    one_kind = quality.fit_quality(rows, fit.where("quality = 1"))
    assert one_kind is None and quality.score_quality(docs, one_kind).where("score <> 0.5").isEmpty()
    unlabelled = toxicity.fit_toxicity(rows, fit.limit(0))
    assert toxicity.score_toxicity(docs, unlabelled).where("score > 0").isEmpty()


def test_conversations_with_nulls_and_ties(spark):
    # Chat turns made up for the test.
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (1, 1, "assistant", "yo"),
                                   (2, None, None, None)], "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in digest_conversations(turns).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["n_turns"], got[2]["loss_chars"]) == (3, 4, 1, 0)


def test_empty_tables(spark, nothing):
    items = spark.createDataFrame([], "item_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    results = [exact_dedup.drop_exact_copies(nothing), simhash_dedup.drop_near_duplicates(nothing),
               decontamination.drop_contaminated(nothing, items), toxicity.drop_toxic(nothing, labels),
               packing.pack_documents(nothing), license_scan.scan_licenses(nothing), token_counts.count_tokens(nothing),
               pseudonyms.pseudonymize_documents(nothing, "key"),
               quality.score_quality(nothing, quality.fit_quality(nothing, labels))]
    assert all(r.isEmpty() for r in results)


def test_pipeline_keeps_columns_until_packing(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES][-1] == "packing"
    packed = corpus_pipeline.run(spark, small_tables)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
