"""Double-array tries over byte strings, walked from many places of a text at once.

A state's edge for a letter leads to the slot ``base[state] + letter``, which
belongs to that state if ``check`` says so.  States are slots, the root is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Slots for each string's letters; the emptier the array, the sooner a state finds room for its edges.
SLOTS_PER_STATE = 3

#: How often a state's edges are tried at another place before they get room at the end.
PLACING_TRIES = 30


@dataclass
class DoubleArray:
    """A trie; ``accept`` has the number of the string that ends in a state, or -1."""

    letters: np.ndarray
    base: np.ndarray
    check: np.ndarray
    accept: np.ndarray

    def count(self, text: np.ndarray, starts: np.ndarray, word_ends: np.ndarray, strings: int) -> np.ndarray:
        """How often each string stands at one of the ``starts`` and ends before a place in ``word_ends``.

        ``word_ends`` marks places of ``text``; the last place must be marked
        and its letter be in no string.
        """
        codes = self.letters[text]
        at, state = starts, np.zeros(len(starts), np.int32)
        counts = np.zeros(strings, np.int64)
        while len(at):
            code = codes[at]
            following = self.base[state] + code
            going = (self.check[following] == state) & (code > 0)
            at, state = at[going] + 1, following[going]
            ended = self.accept[state]
            counts += np.bincount(ended[(ended >= 0) & word_ends[at]], minlength=strings)
        return counts


class _Slots:
    """The growing arrays of a trie under construction; ``check`` is -1 where a slot is free."""

    def __init__(self, width: int) -> None:
        self.width, self.rng = width, np.random.default_rng(0)
        self.base, self.check, self.accept = (np.empty(0, np.int32) for _ in range(3))
        self.grow(width)
        self.check[0] = -2  # the root has no parent

    def grow(self, size: int) -> None:
        """Have at least ``size`` slots."""
        more = max(0, size - len(self.base))
        self.base = np.append(self.base, np.zeros(more, np.int32))
        self.check = np.append(self.check, np.full(more, -1, np.int32))
        self.accept = np.append(self.accept, np.full(more, -1, np.int32))

    def place(self, parent: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Slots for the edges of some states, each state's edges in a row."""
        first = np.concatenate(([True], parent[1:] != parent[:-1]))
        states, owner = parent[first], np.cumsum(first) - 1
        bases, claimed = np.zeros(len(states), np.int32), np.empty(len(self.base), np.int32)
        edges = np.arange(len(parent))
        for _ in range(PLACING_TRIES):
            if not len(edges):
                break
            bases[owner[edges]] = self.rng.integers(0, len(self.base) - self.width, len(states), np.int32)[owner[edges]]
            slots = bases[owner[edges]] + letter[edges]
            claimed[slots] = owner[edges]
            clash = np.zeros(len(states), bool)
            clash[owner[edges[(self.check[slots] != -1) | (claimed[slots] != owner[edges])]]] = True
            placed = ~clash[owner[edges]]
            self.check[slots[placed]] = parent[edges[placed]]
            edges = edges[~placed]
        # States with many edges that found no room get some of their own.
        late = np.unique(owner[edges])
        bases[late] = len(self.base) + np.arange(len(late), dtype=np.int32) * self.width
        self.grow(len(self.base) + len(late) * self.width)
        slots = bases[owner] + letter
        self.check[slots], self.base[states] = parent, bases
        return slots


def build(strings: list[bytes]) -> DoubleArray:
    """A trie of distinct, non-empty strings in ascending order."""
    text = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    firsts = np.cumsum(lengths) - lengths
    used = np.unique(text)
    letters = np.zeros(256, np.int32)
    letters[used] = np.arange(1, len(used) + 1)
    slots = _Slots(len(used) + 1)
    live, state, depth, states = np.arange(len(strings)), np.zeros(len(strings), np.int32), 0, 1
    while len(live):  # all strings grow by a letter
        letter = letters[text[firsts[live] + depth]]
        new = np.concatenate(([True], (state[1:] != state[:-1]) | (letter[1:] != letter[:-1])))
        states += new.sum()
        slots.grow(SLOTS_PER_STATE * states + 2 * slots.width)
        state = slots.place(state[new], letter[new])[np.cumsum(new) - 1]
        depth += 1
        ended = lengths[live] == depth
        slots.accept[state[ended]] = live[ended]
        live, state = live[~ended], state[~ended]
    slots.grow(len(slots.base) + slots.width)  # so that no step leads beyond the arrays
    return DoubleArray(letters, slots.base, slots.check, slots.accept)
