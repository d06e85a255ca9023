"""Compressed token files against the tokenizer library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from partsmith.llm import grammar_files
from partsmith.llm.bpe import tokenizer_file
from partsmith.llm.id_arrays import chunk_ids, encode_texts

PIECES = [" ", "a", "é", "\n", "'s", "<|endoftext|>", "1", "　", " ", "!", "\t", "à", " the", " word", "漢", "°"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def test_ids_equal_the_library(library):
    rng = np.random.default_rng(3)
    texts = ["", *("".join(rng.choice(PIECES, rng.integers(12))) for _ in range(5000))]
    ids, counts = encode_texts(pa.array(texts), chunk_ids(tokenizer_file()))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == list(map(len, want)) and ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("tokens", [0, 1, 2, 3, 50, 5000])
@pytest.mark.parametrize("different", [1, 2, 5])
def test_any_part_of_a_shard_expands_alone(tokens, different):
    rng = np.random.default_rng(tokens)
    ids = rng.integers(0, different, tokens).astype(np.uint32)
    per_document = np.diff(np.concatenate(([0], np.sort(rng.integers(0, tokens + 1, 9)), [tokens])))
    packed = grammar_files.compress(ids, per_document, least=2)
    decoder = grammar_files.Decoder(packed.first_rule, packed.rules, grammar_files.rule_lengths(packed.first_rule, packed.rules))
    at = symbol = 0
    for size, symbols in zip(per_document, packed.per_document, strict=True):
        assert (decoder.expand(packed.symbols[symbol:symbol + symbols]) == ids[at:at + size]).all()
        at, symbol = at + size, symbol + symbols
    if tokens > 3:
        assert (decoder.expand_range(packed.symbols, tokens // 3, tokens // 2) == ids[tokens // 3:][:tokens // 2]).all()


def test_files_give_back_every_document(spark, library):
    texts = {7: "one two", 2: None, 9: "", 4: "the cat sat. " * 900, 1: "é <|endoftext|> x", 5: "one two"}
    rows = [(i, t, "x", 1) for i, t in texts.items()] + [(5, "another", "x", 1), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string, block int").repartition(3)
    files = grammar_files.write_token_files(docs, shard_tokens=50)
    got = sorted(grammar_files.read_token_files(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, 1, 2, 4, 5, 5, 7, 9]
    assert [r["start"] for r in got] == np.cumsum([0, *(r["n_tokens"] for r in got[:-1])]).tolist()
    for r in got:
        ids = np.frombuffer(r["token_ids"], "<u4").tolist()
        texts_of_id = [t for i, t, _, _ in rows if i == r["doc_id"]]
        assert ids in [library.encode(t or "", add_special_tokens=False).ids + [0] for t in texts_of_id]
    sums = {(r["start"], r["ids_crc32"]) for r in grammar_files.read_token_files(files, checksums_only=True).collect()}
    assert sums == {(r["start"], zlib.crc32(r["token_ids"])) for r in got}
    nothing = grammar_files.write_token_files(docs.where("doc_id < 0"))
    assert grammar_files.read_token_files(nothing).isEmpty()


def test_query_equals_the_library(spark, small_tables, library):
    docs = sorted(spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect())
    want, start = [], 0
    for doc_id, text in docs:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, grammar_files.token_files(spark, small_tables).collect())) == want
