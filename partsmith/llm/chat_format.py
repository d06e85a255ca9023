"""Formatting conversations for training, with the template as a black box.

A template turns a list of turns into one text.  Rendering one turn more each
time and comparing successive outputs shows where each turn's text lands,
without knowing how the template works.  If an output doesn't begin with the
one before it, the template rewrites history, and its spans can't be trusted.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

#: Strings with a meaning to common chat templates; inside texts they are broken up by a backslash.
CONTROL = re.compile(r"(<|\[)(\\*)(?=/?(?:s>|INST\]|<SYS>>|</SYS>>)|\|(?:im_start|im_end|endoftext)\|>)")
BROKEN = re.compile(r"(<|\[)\\(\\*)(?=/?(?:s>|INST\]|<SYS>>|</SYS>>)|\|(?:im_start|im_end|endoftext)\|>)")

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escape(text: str) -> str:
    """Break up control strings inside a text; ``unescape`` gives the text back."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return BROKEN.sub(r"\1\2", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between marks, headed by its role."""
    return "".join([_marked(role, text) for role, text in turns])


@functools.lru_cache(maxsize=4096)
def _marked(role: str, text: str) -> str:
    """One marked turn; remembered, since a turn is rendered again with every later one."""
    return f"{TURN_START}{escape(_one_line(role))}\n{escape(text)}{TURN_END}"


def _one_line(role: str) -> str:
    return role.replace("%", "%25").replace("\n", "%0A")


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` was given."""
    turns = [t.partition("\n") for t in formatted.split(TURN_START)[1:]]
    return [(unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text.removesuffix(TURN_END)))
            for role, _, text in turns]


def _shared_start(one: str, other: str) -> int:
    """How many characters two texts have in common at their start."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass
class Rendered:
    """A formatted conversation; ``spans`` has (start, end) of each turn's text inside it."""

    text: str
    spans: list[tuple[int, int]]
    rewrites_history: bool


def render(turns: list[Turn], template: Template = marked_turns) -> Rendered:
    """Render a conversation turn by turn and locate each turn's text.

    What surrounds the text is found by rendering the turn with two texts that
    have no character in common at their ends.
    """
    before, spans, rewrites = template([]), [], False
    for at, (role, _) in enumerate(turns):
        now = template(turns[:at + 1])
        one, other = (template([*turns[:at], (role, probe)]) for probe in ("a", "b"))
        head = _shared_start(one, other)
        rewrites |= not now.startswith(before) or now[:head] != one[:head]
        spans.append((head, len(now) - (len(one) - head - 1)))
        before = now
    return Rendered(before, spans, rewrites)


def format_conversations(rows: DataFrame, template: Template = marked_turns,
                         trained_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with the spans to train on.

    ``rows`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn``
    (nulls first), then by role and text; repeated rows are turns of their own.
    Null roles and texts count as empty.  Returns ``conv_id, n_turns,
    formatted, loss_spans, rewrites_history``; ``loss_spans`` holds start and
    end of each trained text in characters.  A conversation is rendered by one
    task, since a template needs all of its turns.
    """
    def render_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        for conv_id, own in itertools.groupby(every, key=lambda row: row[0]):
            turns = [(role, text) for _, _, role, text in own]
            done = render(turns, template)
            loss = [{"start": s, "end": e} for (s, e), (role, _) in zip(done.spans, turns, strict=True) if role == trained_role]
            yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, "n_turns": len(turns), "formatted": done.text,
                                               "loss_spans": loss, "rewrites_history": done.rewrites_history}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()),
                        ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("rewrites_history", pa.bool_())])
    turns = rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(render_all, "conv_id bigint, n_turns bigint, formatted string, "
                                    "loss_spans array<struct<start: bigint, end: bigint>>, rewrites_history boolean"))
