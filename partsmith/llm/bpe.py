"""Byte-level byte-pair encoding of whole texts, with remembered word encodings.

The vocabulary comes from a ``tokenizer.json`` file.  A single space between
two words always starts a new piece of text, so a text can be cut there and
each chunk encoded on its own.  Chunks recur, so most are looked up.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"

#: How byte-level vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encodings remembered per Python worker, and the longest chunk worth remembering.
REMEMBERED_CHUNKS = 300_000
REMEMBERED_LENGTH = 40


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_of_symbol() -> dict[str, int]:
    """The byte behind each printable symbol in which byte-level vocabularies are written."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level encoding stored in a ``tokenizer.json`` file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    byte_of = _byte_of_symbol()
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    vocabulary = stored["model"]["vocab"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in stored["model"]["merges"]]
    ids = [vocabulary[m] for m in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path}: merges are not in the order of their token ids")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


class ChunkMemo(dict):
    """Results of ``encode`` by chunk; a missing chunk is computed, and remembered if it is short."""

    def __init__(self, encode: Callable[[str], object]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, chunk: str) -> object:
        value = self.encode(chunk)
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_CHUNKS:
                self.clear()
            self[chunk] = value
        return value


#: Spaces that touch other white space, where chunks can't simply be cut at every space.
_CROWDED_SPACE = re.compile(r" \s|\s ")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def chunks(text: str) -> Iterator[str]:
    """Cut a text before each single space between two words; the chunks join to the text."""
    parts = _LONE_SPACE.split(text) if _CROWDED_SPACE.search(text) else text.split(" ")
    yield parts[0]
    yield from map(" ".__add__, parts[1:])


def split_special(text: str, special: dict[str, int]) -> Iterator[tuple[str, int | None]]:
    """(ordinary text, id of the special token after it or None) for each part of ``text``."""
    if not any(s in text for s in special):
        yield text, None
        return
    parts = re.split("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")", text)
    for ordinary, token in zip(parts[::2], [*parts[1::2], None], strict=True):
        yield ordinary, special.get(token)
