"""Token ids of many texts at once, as one numpy array.

Texts are cut before every space that stands alone between two words, where
byte-level vocabularies always start a new piece.  Most chunks recur, so only
the distinct ones of a batch are looked up or encoded; the ids of the texts
are then gathered from theirs.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from partsmith.llm.bpe import load_encoding

#: Encodings remembered per Python worker.
REMEMBERED_CHUNKS = 500_000

#: Bytes of text encoded at a time; a longer text is taken whole.
BLOCK_BYTES = 2_000_000


class ChunkIds:
    """Token ids of chunks, each as bytes of little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str) -> None:
        self.encoding = load_encoding(path)
        self.known: dict[bytes, bytes] = {}
        tokens = self.encoding.decode_tokens_bytes(range(self.encoding.n_vocab))
        self.after_space = np.array([t.startswith(b" ") for t in tokens])
        self.special = [s.encode() for s in self.encoding.special_tokens_set]

    def look_up(self, chunks: list[bytes]) -> list[bytes]:
        """The ids of every chunk; new ones are encoded and remembered."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        new = [c for c in chunks if c not in self.known]
        words = [c for c in new if c[:1] == b" " and c.count(b" ") == 1]
        text = b"".join(words)
        if not any(s in text for s in self.special):
            # Only the first token of a word starts with a space, so one call encodes them all.
            ids = self.encoding.encode_to_numpy(text.decode(), disallowed_special=()).astype("<u4")
            starts = np.flatnonzero(self.after_space[ids])
            ends, stored = np.append(starts[1:], len(ids)) * 4, ids.tobytes()
            self.known.update(zip(words, map(stored.__getitem__, map(slice, (starts * 4).tolist(), ends.tolist())), strict=True))
            new = [c for c in new if c not in self.known]
        for chunk in new:
            self.known[chunk] = array("I", self.encoding.encode(chunk.decode(), allowed_special="all")).tobytes()
        return list(map(self.known.__getitem__, chunks))


@functools.lru_cache(maxsize=1)
def chunk_ids(path: str) -> ChunkIds:
    """The worker's remembered encodings for a vocabulary file."""
    return ChunkIds(path)


def _lone_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of spaces with no white space beside them.

    Some characters whose first byte white space may have too count as white
    space; a cut too few changes nothing.
    """
    at = np.flatnonzero(data[3:-1] == 32) + 3
    before, after = data[at - 1], data[at + 1]
    third = data[at - 3]
    spaced = (before <= 32) | (after <= 32) | (after == 0xC2) | ((after >= 0xE1) & (after <= 0xE3))
    spaced |= (before >= 0x80) & ((data[at - 2] == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    return at[~spaced]


def encode_texts(texts: pa.StringArray, known: ChunkIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each text has."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if low == high:
        return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    texts_at = offsets[:-1] - low
    filled = np.flatnonzero(np.diff(offsets))
    starts = np.zeros(high - low, bool)
    starts[texts_at[filled]] = True
    starts[_lone_spaces(data)] = True
    cuts = np.flatnonzero(starts).astype(np.int32)
    chunks = pa.BinaryArray.from_buffers(pa.binary(), len(cuts), [
        None, pa.py_buffer(np.append(cuts, np.int32(high - low))), pa.py_buffer(data)]).dictionary_encode()
    ids = known.look_up(chunks.dictionary.to_pylist())
    which = chunks.indices.to_numpy()
    sizes = np.fromiter((len(i) // 4 for i in ids), np.int64, len(ids))
    counts, firsts = sizes[which], (np.cumsum(sizes) - sizes)[which]
    ends = np.cumsum(counts)
    shifts = np.repeat((firsts - (ends - counts)).astype(np.int32), counts)
    gathered = np.frombuffer(b"".join(ids), "<u4")[shifts + np.arange(len(shifts), dtype=np.int32)]
    per_text = np.zeros(len(texts), np.int64)
    per_text[filled] = np.add.reduceat(counts, np.searchsorted(cuts, texts_at[filled]))
    return gathered, per_text


def text_blocks(texts: pa.StringArray) -> Iterator[tuple[int, int]]:
    """Slices ``(first, end)`` of the texts with about ``BLOCK_BYTES`` each."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, int(offsets[first]) + BLOCK_BYTES, "right")) - 1)
        yield first, end
        first = end
