"""Incrementally decode token ids to UTF-8, handling characters split across tokens."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from listenlake.llm.arrays import Ragged

REPLACEMENT = "\ufffd".encode()

# Well-formed UTF-8 sequences from the Unicode standard: lead bytes, valid second bytes, and
# sequence length. Any subsequent byte is a regular continuation byte.
_CONTINUATION = range(0x80, 0xC0)
_VALID_SEQUENCES = (
    (range(0xC2, 0xE0), _CONTINUATION, 2),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), 3),
    (range(0xE1, 0xED), _CONTINUATION, 3),
    (range(0xED, 0xEE), range(0x80, 0xA0), 3),
    (range(0xEE, 0xF0), _CONTINUATION, 3),
    (range(0xF0, 0xF1), range(0x90, 0xC0), 4),
    (range(0xF1, 0xF4), _CONTINUATION, 4),
    (range(0xF4, 0xF5), range(0x80, 0x90), 4),
)
_LEAD_BYTES = {
    byte: (second, length)
    for first, second, length in _VALID_SEQUENCES
    for byte in first
}


class Utf8StateMachine:
    """Emits complete characters, buffers incomplete sequences and replaces invalid ones."""

    def __init__(self):
        self._held = b""
        self._allowed, self._length = _CONTINUATION, 0

    def step(self, byte: int) -> bytes:
        """Consume one byte and return any completed characters."""
        if self._held and byte in self._allowed:
            self._held, self._allowed = self._held + bytes([byte]), _CONTINUATION
            if len(self._held) < self._length:
                return b""
            character, self._held = self._held, b""
            return character
        flushed = self.flush()
        if byte in _LEAD_BYTES:
            self._held = bytes([byte])
            self._allowed, self._length = _LEAD_BYTES[byte]
            return flushed
        return flushed + (bytes([byte]) if byte < 0x80 else REPLACEMENT)

    def flush(self) -> bytes:
        """Clear the buffer, returning U+FFFD if it contained an incomplete sequence."""
        pending, self._held = self._held, b""
        return REPLACEMENT if pending else b""


class TokenBytes:
    """Lookup table from token id to bytes. Out-of-vocabulary ids map to U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_id) + 1
        tokens = [
            tokens_by_id.get(rank, REPLACEMENT) for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.large_binary())
        self._is_fragment = np.array(
            [
                not token or token.decode(errors="ignore").encode() != token
                for token in tokens
            ]
        )

    def look_up(self, ids: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return the token bytes and the indices of fragments (empty or invalid UTF-8 tokens)."""
        ids = np.minimum(ids, self._unknown)
        return Ragged.from_binary(self._tokens.take(ids)), np.flatnonzero(
            self._is_fragment[ids]
        )


class StreamDecoder:
    """Decodes one stream of token ids, fed in chunks of any size, to valid UTF-8."""

    def __init__(self, vocabulary: TokenBytes):
        self._vocabulary = vocabulary
        self._machine = Utf8StateMachine()

    def feed(self, ids: np.ndarray) -> bytes:
        """Decode a chunk of token ids and return the completed characters.

        Tokens that are valid UTF-8 always reset the state machine, so runs of them are copied
        in bulk and only fragments are processed byte by byte.
        """
        tokens, fragment_indices = self._vocabulary.look_up(ids)
        data = tokens.values.tobytes()
        starts = [*tokens.bounds[fragment_indices].tolist(), len(data)]
        ends = [*tokens.bounds[fragment_indices + 1].tolist(), len(data)]
        parts, offset = [], 0
        for start, end in zip(starts, ends, strict=True):
            if start > offset:
                parts += self._machine.flush(), data[offset:start]
            parts += map(self._machine.step, data[start:end])
            offset = end
        return b"".join(parts)

    def finish(self) -> bytes:
        """End the stream, flushing any incomplete sequence as U+FFFD."""
        return self._machine.flush()
