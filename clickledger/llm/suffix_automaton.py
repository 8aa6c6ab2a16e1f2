"""A suffix automaton over UTF-8, laid out for vectorized matching of many texts with NumPy."""

from array import array
from collections.abc import Iterator

import numpy as np

PADDING = 0


def build_automaton(reference: bytes) -> np.ndarray:
    """Build an automaton that accepts exactly the substrings of ``reference``.

    The result is a row-displacement table of linear size. A state is an index into the table, and
    the initial state is 0. A transition on a byte exists if the low byte of the entry at
    ``state + byte`` equals that byte; the entry's higher bits then hold the next state.
    ``reference`` must not contain zero bytes.
    """
    transitions = _build_transitions(reference)

    def get_edges(state: int) -> list[tuple[int, int]]:
        return [
            edge
            for edge in transitions.of(state)
            if state or is_character_start(edge[0])
        ]

    # `occupied` is a bitmask of the slots in use, starting at `base`.
    bases, occupied, base = array("i"), 0, 0
    for state in range(len(transitions.newest)):
        row_mask = sum(1 << symbol for symbol, _ in get_edges(state))
        while occupied & row_mask:
            base, occupied = base + 1, occupied >> 1
        bases.append(base)
        base = base + 1
        occupied = (occupied | row_mask) >> 1
    if base >= 1 << 24:
        raise ValueError(
            "the reference text is too long for one automaton; use a smaller sample"
        )
    table = np.zeros(base + 256, np.uint32)
    for state, base in enumerate(bases):
        for symbol, target in get_edges(state):
            table[base + symbol] = bases[target] << 8 | symbol
    return table


def count_phrases(automaton: np.ndarray, byte_matrix: np.ndarray) -> np.ndarray:
    """Count the phrases in each column of ``byte_matrix``; short columns end in ``PADDING``.

    A phrase is the longest match with the reference, plus the first mismatched character, if any.
    """
    state = np.zeros(byte_matrix.shape[1], np.uint32)
    phrase_counts = np.zeros(byte_matrix.shape[1], np.int32)
    for symbols in byte_matrix:
        phrase_counts += (state == 0) & is_character_start(symbols)
        entry = automaton.take(state + symbols)
        state = (entry >> 8) * (entry.astype(np.uint8) == symbols)
    return phrase_counts


def is_character_start(symbols: int | np.ndarray) -> bool | np.ndarray:
    """Return whether each byte is neither padding nor a UTF-8 continuation byte."""
    return (symbols != PADDING) & (symbols & 0xC0 != 0x80)


class _TransitionTable:
    """Transitions as per-state linked lists in flat arrays, using far less memory than dicts."""

    def __init__(self):
        self.newest = array("i", [-1])
        self.targets = array("i")
        self._symbols = bytearray()
        self._older = array("i")

    def add_state(self) -> int:
        self.newest.append(-1)
        return len(self.newest) - 1

    def add(self, state: int, symbol: int, target: int) -> None:
        self._older.append(self.newest[state])
        self.newest[state] = len(self.targets)
        self._symbols.append(symbol)
        self.targets.append(target)

    def find(self, state: int, symbol: int) -> int:
        """Return the index in ``targets`` of the state's transition on ``symbol``, or -1."""
        edge = self.newest[state]
        while edge >= 0 and self._symbols[edge] != symbol:
            edge = self._older[edge]
        return edge

    def of(self, state: int) -> Iterator[tuple[int, int]]:
        edge = self.newest[state]
        while edge >= 0:
            yield self._symbols[edge], self.targets[edge]
            edge = self._older[edge]


def _build_transitions(reference: bytes) -> _TransitionTable:
    """Build the transition table using the online construction of Blumer et al. (1985)."""
    transitions = _TransitionTable()
    suffix_links = array("i", [-1])
    depths = array("i", [0])
    last = 0
    for symbol in reference:
        state, last = last, transitions.add_state()
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and (edge := transitions.find(state, symbol)) < 0:
            transitions.add(state, symbol, last)
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions.targets[edge]
        if depths[target] == depths[state] + 1:
            suffix_links[last] = target
            continue
        clone = transitions.add_state()
        for transition in transitions.of(target):
            transitions.add(clone, *transition)
        suffix_links.append(suffix_links[target])
        depths.append(depths[state] + 1)
        while (
            state >= 0
            and transitions.targets[edge := transitions.find(state, symbol)] == target
        ):
            transitions.targets[edge] = clone
            state = suffix_links[state]
        suffix_links[target] = suffix_links[last] = clone
    return transitions
