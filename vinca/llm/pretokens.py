"""Cut texts into pre-tokens with a small state machine instead of a regex.

The pattern ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
is run as a deterministic machine over character classes. Every class is a
function from state to state, and those functions are closed under composition
(a small monoid), so the state in front of every character follows from an
associative scan: blocks of characters are composed side by side, the block
results are combined by a prefix scan, and each block is then given its entry
state. All steps are numpy operations over whole batches of documents.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from vinca.llm.words import SMALL_RUN, runs

# Symbols: letter, number, other, white space inside a run, a run's last
# character when it is a space or something else, an apostrophe that begins a
# contraction with one or two letters, and the end of a document.
LETTER, NUMBER, OTHER, SPACE_RUN, LAST_SPACE, LAST_WHITE, CONTRACT_1, CONTRACT_2, END = range(9)

# States: nothing open, an open run of each kind, a space waiting for a run,
# and a contraction with one or two letters to come.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHER, IN_SPACES, AFTER_SPACE, NEED_1, NEED_2 = range(8)
N_STATES = 8

_JOINS = {  # symbol: states in which the character continues the open pre-token
    LETTER: {IN_LETTERS, AFTER_SPACE, NEED_1, NEED_2},
    NUMBER: {IN_NUMBERS, AFTER_SPACE},
    OTHER: {IN_OTHER, AFTER_SPACE},
    SPACE_RUN: {IN_SPACES},
    LAST_SPACE: set(),
    LAST_WHITE: set(),
    CONTRACT_1: {IN_OTHER, AFTER_SPACE},
    CONTRACT_2: {IN_OTHER, AFTER_SPACE},
    END: set(),
}
_OPENS = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHER, SPACE_RUN: IN_SPACES,
          LAST_SPACE: AFTER_SPACE, LAST_WHITE: CLOSED, CONTRACT_1: NEED_1, CONTRACT_2: NEED_2,
          END: CLOSED}

BLOCK = 64
CODE_POINTS_AT_ONCE = 0x800  # surrogates begin and end with a block


def _next_state(state: int, symbol: int) -> int:
    if symbol == LETTER and state == NEED_2:
        return NEED_1
    if symbol == LETTER and state == NEED_1:
        return CLOSED
    if symbol in (CONTRACT_1, CONTRACT_2) and state in _JOINS[symbol]:
        return IN_OTHER
    return _OPENS[symbol]


@lru_cache(maxsize=1)
def _machine():
    """The monoid of the symbols' functions as tables: the composition of two
    elements, the element of each symbol, and whether a symbol begins a
    pre-token in the state that an element leads to from CLOSED."""
    elements = [tuple(range(N_STATES))]
    number = {elements[0]: 0}
    symbols = [tuple(_next_state(s, c) for s in range(N_STATES)) for c in range(9)]
    todo = list(elements)
    while todo:
        f = todo.pop()
        for g in symbols:
            h = tuple(g[f[s]] for s in range(N_STATES))
            if h not in number:
                number[h] = len(elements)
                elements.append(h)
                todo.append(h)
    # There are 15 functions, so a pair of them fits into one byte, and tables of
    # 256 bytes do for every step.
    compose, begins = bytearray(256), bytearray(256)
    for i, f in enumerate(elements):
        for j, g in enumerate(elements):
            compose[i << 4 | j] = number[tuple(g[f[s]] for s in range(N_STATES))]
        for c in range(9):
            begins[i << 4 | c] = f[CLOSED] not in _JOINS[c]
    element_of = bytes(number[f] for f in symbols).ljust(256, b"\0")
    return bytes(compose), element_of, bytes(begins)


def _look_up(table: bytes, index: np.ndarray) -> np.ndarray:
    return np.frombuffer(index.tobytes().translate(table), np.uint8).reshape(index.shape)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_RUN of every code point, as the tokenizer
    library's own regex engine sees it: Python knows another Unicode version.
    The library drops what its pattern does not match and, with a vocabulary of
    single bytes, gives back the bytes of the rest. It is asked about a few
    thousand code points at a time: it needs over 100 bytes for each."""
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE_RUN, r"\s+")):
        library = tiktoken.Encoding(pattern, pat_str=pattern, special_tokens={},
                                    mergeable_ranks={bytes([b]): b for b in range(256)})
        for first in range(0, 0x110000, CODE_POINTS_AT_ONCE):
            if not 0xD800 <= first < 0xE000:  # surrogates stand in no text
                matched = library.encode_ordinary("".join(map(chr, range(first, first + CODE_POINTS_AT_ONCE))))
                table[np.frombuffer(bytes(matched).decode().encode("utf-32-le"), np.uint32)] = kind
    return table


def composed_before(elements: np.ndarray) -> np.ndarray:
    """For every character, the composed function of all characters in front of
    it, by a blocked scan over the characters' monoid elements."""
    compose = _machine()[0]
    size = len(elements)
    blocks = -(-size // BLOCK)
    grid = np.zeros((blocks, BLOCK), np.uint8)  # element 0 changes nothing
    grid.ravel()[:size] = elements
    grid = np.ascontiguousarray(grid.T)
    inside = np.zeros((BLOCK + 1, blocks), np.uint8)
    for i in range(BLOCK):
        inside[i + 1] = _look_up(compose, inside[i] << 4 | grid[i])
    total, step = inside[BLOCK].copy(), 1
    while step < blocks:
        total[step:] = _look_up(compose, total[:-step] << 4 | total[step:])
        step *= 2
    entry = np.zeros(blocks, np.uint8)
    entry[1:] = total[:-1] << 4
    before = _look_up(compose, entry[None, :] | inside[:BLOCK])
    return np.ascontiguousarray(before.T).ravel()[:size]


def cut(texts: list[str]) -> list[list[str]]:
    """The pre-tokens of every text, in order; they join to the text again."""
    if not texts:
        return []
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = character_classes()[points]
    white = symbols == SPACE_RUN
    white[ends] = True
    last = white.copy()
    last[:-1] &= ~white[1:]
    last[-1] = False
    symbols[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_WHITE)
    marks = np.flatnonzero(points == 0x27)
    if len(marks):
        # The joined text ends in a line break, so two characters past an
        # apostrophe are read from the text padded by one.
        first, second = points[marks + 1], np.append(points, 0)[marks + 2]
        symbols[marks[np.isin(first, [ord(c) for c in "stmd"])]] = CONTRACT_1
        pairs = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e"))
        symbols[marks[pairs | ((first == ord("l")) & (second == ord("l")))]] = CONTRACT_2
    symbols[ends] = END
    _, element_of, begins = _machine()
    before = composed_before(_look_up(element_of, symbols))
    starts = np.flatnonzero(_look_up(begins, before << 4 | symbols))
    # Every document end begins a piece of its own, which is left out.
    after = np.searchsorted(starts, ends)
    at = starts.tolist()
    out, i = [], 0
    for j in after.tolist():
        out.append([joined[a:b] for a, b in zip(at[i:j], at[i + 1:j + 1])])
        i = j + 1
    return out


def text_runs(column: pa.Array, max_bytes: int = SMALL_RUN):
    """A text column as lists of strings, null as empty, about ``max_bytes`` at
    a time, so that what is made for one run stays small."""
    for _, part in runs(column, max_bytes):
        yield [text or "" for text in part.to_pylist()]
