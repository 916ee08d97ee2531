"""Byte-pair encoding (BPE) as a deterministic finite-state transducer from bytes to token ids.

Merges never cross a final token boundary, so the text on either side can be encoded independently.
A nondeterministic transducer could therefore guess where the current token starts, emit the tokens
before it, and match the current token against the vocabulary prefixes. This module determinises
that transducer: a state represents all remaining candidate start positions, and a transition emits
the common prefix of their outputs. States are keyed by the bytes not yet emitted. The length of
this buffer, the lookahead, is bounded by the vocabulary rather than the input (Berglund and van der
Merwe, "Formalizing BPE Tokenization").

The full transducer would be huge, so transitions are built lazily on first use.
"""

import math
from collections.abc import Mapping
from itertools import pairwise
from os.path import commonprefix

# Terminates each input piece. This byte never occurs in valid UTF-8.
PIECE_END = b"\xff"


class _State(dict):
    """Lazy transition table that maps a byte to the next state and the emitted token ids."""

    __slots__ = ("pending", "is_whole", "_machine")

    def __init__(self, transducer: "MergeTransducer", pending: bytes, is_whole: bool):
        self._machine = transducer
        self.pending = pending
        self.is_whole = is_whole

    def __missing__(self, byte: int) -> tuple["_State", tuple[int, ...]]:
        self[byte] = transition = self._machine.determinise(self, byte)
        return transition


class MergeTransducer:
    """BPE transducer for a vocabulary whose token ids are also its merge ranks.

    When the cache reaches ``max_states``, all states are evicted and rebuilt on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_states: int = 300_000):
        self._ranks = ranks
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._max_states = max_states
        self._states: dict[tuple[bytes, bool], _State] = {}
        self._outputs: dict[tuple[int, ...], tuple[int, ...]] = {}
        self._merged: dict[bytes, tuple[int, ...]] = {}

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(len(pending) for pending, _ in self._states)

    def encode(self, pieces: bytes) -> list[int]:
        """Encode ``PIECE_END``-terminated pieces. A piece in the vocabulary is never split."""
        ids, state = [], self._state(b"", is_whole=True)
        for byte in pieces:
            state, emitted = state[byte]
            if emitted:
                ids += emitted
        return ids

    def determinise(self, state: _State, byte: int) -> tuple[_State, tuple[int, ...]]:
        """Compute the next state and the emitted token ids for one input byte."""
        if byte == PIECE_END[0]:
            is_token = state.is_whole and state.pending in self._ranks
            final_ids = (
                (self._ranks[state.pending],)
                if is_token
                else self._merge(state.pending)
            )
            return self._state(b"", is_whole=True), final_ids
        data = state.pending + bytes([byte])
        starts = [start for start in range(len(data)) if data[start:] in self._prefixes]
        emitted = (
            commonprefix([self._merge(data[:start]) for start in starts])
            if starts[0]
            else ()
        )
        pending = data[sum(map(self._lengths.get, emitted)) :]
        next_state = self._state(pending, state.is_whole and not emitted)
        return next_state, self._outputs.setdefault(emitted, emitted)

    def _state(self, pending: bytes, is_whole: bool) -> _State:
        if len(self._states) >= self._max_states:
            for cache in (
                *self._states.values(),
                self._states,
                self._outputs,
                self._merged,
            ):
                cache.clear()
        if (pending, is_whole) not in self._states:
            self._states[pending, is_whole] = _State(self, pending, is_whole)
        return self._states[pending, is_whole]

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Encode ``data`` as a complete piece, applying merges by rank, leftmost first."""
        if data not in self._merged:
            parts = [bytes([byte]) for byte in data]
            while len(parts) > 1:
                ranks = [
                    self._ranks.get(left + right, math.inf)
                    for left, right in pairwise(parts)
                ]
                if (min_rank := min(ranks)) == math.inf:
                    break
                idx = ranks.index(min_rank)
                parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            self._merged[data] = tuple(self._ranks[part] for part in parts)
        return self._merged[data]
