"""Byte-pair merges compiled, as they are needed, into a transducer from bytes to token ids.

Byte-pair encoding has two properties that make it a finite-state job. For
every prefix of a piece there is exactly one last token, and a token may
follow another one exactly if merging the bytes of the two gives those two
tokens back. A state therefore holds only what later tokens can depend on: the
bytes from the first place where a later token may still start, and what the
token before each such place could still merge with. Each move reads a byte and names the last token
up to it. A token is settled, and emitted, once the ways back from all open
places run through it; tokens are short, so that takes a bounded number of
bytes. States and moves are made when a text first needs them and then reused.
"""

from __future__ import annotations

import base64

from pyspark.sql import SparkSession

#: States kept before the machine starts afresh; this bounds its memory, not what it can encode.
MAX_STATES = 150_000
#: Bytes read between two looks for settled tokens within one piece.
SETTLE_EVERY = 4096


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """A vocabulary of ``base64-token rank`` lines, one per line, as token bytes -> id."""
    lines = spark.read.text(path).collect()
    return {base64.b64decode(token): int(rank) for token, rank in (row[0].split() for row in lines if row[0])}


class _State(dict):
    """Moves by byte, as (next state, id of the last token, its length), made when first asked for.

    ``places``: for each place where a later token may start, how far back it
    is and the parts at the end of the token before it that may still matter.
    """

    __slots__ = ("machine", "text", "places")

    def __init__(self, machine: Transducer, text: bytes, places: tuple):
        super().__init__()
        self.machine, self.text, self.places = machine, text, places

    def __missing__(self, byte: int) -> tuple:
        move = self[byte] = self.machine.move(self, byte)
        return move


class Transducer:
    """Encodes pieces (the matches of the split pattern) byte by byte."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.starts: dict[bytes, int] = {}  # each proper start of a token, with the lowest rank it leads to
        for token, rank in sorted(ranks.items(), key=lambda x: -x[1]):
            self.starts.update(dict.fromkeys((token[:n] for n in range(len(token))), rank))
        self.max_states = max_states
        self.states: dict[tuple, _State] = {}
        self.shared: dict[tuple, tuple] = {}  # most states have places in common with others; each is held once
        self.edges: dict[bytes, tuple[list, list] | None] = {}

    def encode(self, piece: bytes) -> list[int]:
        known = self.ranks.get(piece)
        if known is not None:
            return [known]
        state, out, read = self._state(b"", ((0, ()),)), [], []
        for start in range(0, len(piece), SETTLE_EVERY):
            if start:
                settled = self._settled(read, state)
                out += self._back(read, settled)
                read = read[settled:]
            for byte in piece[start:start + SETTLE_EVERY]:
                move = state[byte]
                read.append(move)
                state = move[0]
        return out + self._back(read, len(read))

    @staticmethod
    def _back(read: list[tuple], end: int) -> list[int]:
        """The tokens of the first ``end`` bytes read."""
        out = []
        while end > 0:
            _, rank, length = read[end - 1]
            out.append(rank)
            end -= length
        out.reverse()
        return out

    @staticmethod
    def _settled(read: list[tuple], state: _State) -> int:
        """The last cut that every way on from ``state`` shares."""
        ends = {len(read) - back for back, _ in state.places}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - read[last - 1][2])
        return ends.pop()

    def _edges(self, token: bytes) -> tuple[list, list] | None:
        """What stands at the left and at the right end of a token while it is being merged.

        Each part comes with the rank of the merge that ends it. None: merging
        the token's own bytes doesn't give the token.
        """
        if token not in self.edges:
            parts, none = [token[i:i + 1] for i in range(len(token))], len(self.ranks)
            left, right = [], []
            while len(parts) > 1:
                rank, at = min((self.ranks.get(parts[i] + parts[i + 1], none), i) for i in range(len(parts) - 1))
                if rank == none:
                    break
                if at == 0:
                    left.append((parts[0], rank))
                if at == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.edges[token] = None if len(parts) > 1 else ([*left, (token, none)], [*right, (token, none)])
        return self.edges[token]

    def _follows(self, before: tuple, token: bytes) -> bool:
        """Whether no merge across the border comes before those inside the two tokens."""
        ranks, none = self.ranks, len(self.ranks)
        for a, ends_a in before:
            for b, ends_b in self._edges(token)[0]:
                rank = ranks.get(a + b, none)
                # Of two equal merges the left one comes first.
                if rank < ends_a and rank <= ends_b and rank != none:
                    return False
        return True

    def _matters(self, before: tuple, since: bytes) -> tuple:
        """Of the parts before a place, those that may merge with what starts there, given its bytes so far."""
        starts, ranks, none = self.starts, self.ranks, len(self.ranks)
        return tuple([(a, ends) for a, ends in before if starts.get(a + since, none) < ends
                      or any(ranks.get(a + since[:n], none) < ends for n in range(1, len(since) + 1))])

    def _state(self, text: bytes, places: tuple) -> _State:
        state = self.states.get((text, places))
        if state is None:
            if len(self.states) >= self.max_states:
                self.states, self.shared = {}, {}
            places = tuple([self.shared.setdefault(place, place) for place in places])
            state = self.states[text, places] = _State(self, text, places)
        return state

    def move(self, state: _State, byte: int) -> tuple[_State, int, int]:
        text = state.text + bytes((byte,))
        size, ranks, starts = len(text) - 1, self.ranks, self.starts
        found, places = None, []
        for back, before in state.places:
            token = text[size - back:]
            if found is None and token in ranks and self._edges(token) and self._follows(before, token):
                found = token
            if token in starts:
                places.append((back + 1, self._matters(before, token)))
        if found is None:
            raise ValueError("the vocabulary lacks a single byte")
        places.append((0, self._matters(self._edges(found)[1], b"")))
        return self._state(text[size + 1 - places[0][0]:], tuple(places)), ranks[found], len(found)
