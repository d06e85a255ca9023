"""Digests of formatted conversations, read back from the formatted text alone."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmith.llm.chat_format import format_conversations, read_turns, unescape


def digest_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations and summarize what the formatted texts hold.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``.  The first digest covers role, line break, text and line
    break of every turn; the second the texts under the loss mask, unescaped.
    """
    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, trained in zip(formatted, spans, strict=True):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in trained)
            out.append((len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                        len(loss), _sha256(loss), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (format_conversations(rows).select("conv_id", digest("formatted", "loss_spans").alias("digest"))
            .select("conv_id", "digest.*"))


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
