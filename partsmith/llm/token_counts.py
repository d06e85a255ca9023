"""Token counts of whole texts, merging only words that aren't tokens themselves.

Once, the driver encodes every string of the vocabulary by itself.  Those
that give a single token are proven: a word equal to one of them counts as
one token without merging.  Byte pairs are merged only for other words.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from partsmith.llm.bpe import SPLIT_PATTERN, ChunkMemo, chunks, load_encoding, split_special, tokenizer_file
from partsmith.llm.tables import whole_text
from partsmith.session import read_table

TOKEN_LIMIT = 512

_WORDS = regex.compile(SPLIT_PATTERN)


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary's strings that are one word and encode as one token."""
    tokenizer = Tokenizer.from_file(path)
    ids = sorted(tokenizer.get_vocab().values())
    strings = [s for s in tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=True) if s]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1 and _WORDS.fullmatch(s))


def token_counter(path: str, whole: frozenset[str]) -> Callable[[str], int]:
    """A function that counts the tokens of a text."""
    encoding = load_encoding(path)
    merge, special = encoding.encode_ordinary, encoding._special_tokens

    def count_chunk(chunk: str) -> int:
        return sum(1 if word in whole else len(merge(word)) for word in _WORDS.findall(chunk))

    memo = ChunkMemo(count_chunk)

    def count(text: str) -> int:
        return sum(sum(map(memo.__getitem__, chunks(ordinary))) + (token is not None)
                   for ordinary, token in split_special(text, special))

    return count


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row; null text counts as empty.

    Counts equal those of the tokenizer library with its defaults, special
    tokens inside texts included.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer_file(tokenizer)))  # as large as the vocabulary
    counters: dict[str, Callable[[str], int]] = {}

    @F.pandas_udf("bigint")
    def n_tokens(texts: pd.Series) -> pd.Series:
        path = tokenizer_file(tokenizer)
        if path not in counters:
            counters[path] = token_counter(path, whole.value)
        return texts.map(counters[path]).astype("int64")

    counted = docs.select("doc_id", F.octet_length(whole_text()).cast("bigint").alias("n_bytes"),
                          n_tokens(whole_text()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
