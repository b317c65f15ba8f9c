"""Equal strings of a given length among many short texts, by a Burrows-Wheeler transform.

The texts are put into one sequence and its suffixes are sorted, which gives
the transform: for each suffix in order, the character before it. Common
prefixes are then found by increasing length, without looking at the texts
again. All suffixes start as one interval. Going back by one character turns
each interval into smaller ones whose common prefix is longer by one, so a
border between neighbours that is found in one step shows where borders lie in
the next. After as many steps as the strings are long, neighbours without a
border between them begin with the same string.
"""

from __future__ import annotations

import numpy as np

#: Characters are packed by so many into the first sort's keys.
PACKED = 6


def sorted_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of ``codes`` (0 to 511) start, in order of their first ``depth`` characters or more."""
    size = len(codes)
    padded = np.concatenate([codes.astype(np.int64), np.zeros(PACKED, np.int64)])
    keys = np.zeros(size, np.int64)
    for i in range(PACKED):
        keys = keys << 9 | padded[i:i + size]
    length = PACKED
    while True:
        order = np.argsort(keys, kind="stable")
        ranks = np.empty(size, np.int64)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if length >= depth or ranks[order[-1]] == size:
            return order
        keys = ranks * (size + 1)
        keys[:-length] += ranks[length:]
        length *= 2


def equal_strings(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``length`` bytes in ``texts``: (group, text, offset), ordered by group; equal ones share a group."""
    sizes = np.array([len(t) + 1 for t in texts])
    codes = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    codes[ends - 1] = 0  # the end of a text is no character
    order = sorted_suffixes(codes, length)
    before = codes[order - 1]

    # Where the suffix one character longer stands, and the last place before this one with the same character before it.
    by_character = np.argsort(before, kind="stable")
    longer = np.empty(len(codes), np.int64)
    longer[by_character] = np.arange(len(codes))
    last = np.full(len(codes), -1)
    same = before[by_character[1:]] == before[by_character[:-1]]
    last[by_character[1:][same]] = by_character[:-1][same]

    border = np.zeros(len(codes), bool)
    border[longer[last < 0]] = True
    open_places = np.flatnonzero(last >= 0)
    for _ in range(1, length):
        borders = np.cumsum(border)
        found = borders[open_places] > borders[last[open_places]]
        if not found.any():
            break
        border[longer[open_places[found]]] = True
        open_places = open_places[~found]

    text = np.searchsorted(ends, order, side="right")
    offset = order - (ends - sizes)[text]
    whole = offset + length < sizes[text]
    return np.cumsum(border)[whole], text[whole], offset[whole]
