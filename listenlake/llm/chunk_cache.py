"""Cache token ids per text chunk to avoid re-encoding repeated chunks.

Byte-level BPE splits text by a pattern and never merges across the splits. The pattern always
splits where whitespace follows non-whitespace, so the chunks between these boundaries can be
encoded independently and their ids concatenated. Most chunks are common words.
"""

from collections.abc import Callable, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from listenlake.functions.text import WHITE_SPACE
from listenlake.llm.arrays import Ragged, lengths_to_offsets
from listenlake.llm.words import is_space

TOKEN_ID = np.dtype("<u4")

# Batches of this size are large enough for most of their words to occur several times.
ENCODING_BYTES = 2**21

# The last two bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(c.encode()[-2:]) for c in WHITE_SPACE if not c.isascii()
]


def find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of valid chunk boundaries over byte offsets 0 to ``len(data)`` inclusive."""
    positions = np.flatnonzero(is_space(data[2:]) & (data[1:-1] > 0x20)) + 2
    preceding_bytes = data[positions - 2].astype(np.uint16) << 8 | data[positions - 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = ~np.isin(preceding_bytes, _WIDE_SPACE_ENDINGS)
    return is_boundary


class ChunkCache:
    """A text encoder wrapper that caches the token ids of about ``capacity`` short chunks.

    ``token_sizes`` maps each token id to its length in bytes.
    """

    _LONGEST_REMEMBERED = 64
    _CHUNKS_PER_TEXT = 64

    def __init__(
        self,
        encode_texts: Callable[[list[str]], list[list[int]]],
        token_sizes: Mapping[int, int],
        capacity: int = 500_000,
    ):
        self._encode_texts = encode_texts
        self._token_sizes = np.zeros(max(token_sizes) + 1, np.int64)
        self._token_sizes[list(token_sizes)] = list(token_sizes.values())
        self._capacity = capacity
        self._known = pa.schema(
            dict.fromkeys(["chunk", "ids"], pa.large_binary())
        ).empty_table()

    def encode(self, column: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        texts = Ragged.from_binary(column)
        is_boundary = find_chunk_boundaries(texts.values)
        is_boundary[texts.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        ids = Ragged.from_binary(
            self._look_up(chunks.dictionary).take(chunks.indices), TOKEN_ID
        )
        # Otherwise Arrow's memory pool retains scratch buffers of every size it has allocated.
        pa.default_memory_pool().release_unused()
        return Ragged(ids.values, ids.bounds[np.searchsorted(boundaries, texts.bounds)])

    def _look_up(self, distinct_chunks: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._known["chunk"], distinct_chunks)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_chunks)), hit_indices)
        cached_ids = self._known["ids"].filter(input_indices.is_valid())
        new_ids = self._encode_chunks(distinct_chunks.take(miss_indices)).to_binary()
        self._remember(distinct_chunks.take(miss_indices), new_ids)
        input_order = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(input_order)

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        if len(self._known) > self._capacity:
            # Evict the newer half, since common words tend to be cached early.
            self._known = self._known.slice(0, self._capacity // 2)
        is_short = pc.less_equal(pc.binary_length(chunks), self._LONGEST_REMEMBERED)
        if new_entries := pa.table({"chunk": chunks, "ids": ids}).filter(is_short):
            self._known = pa.concat_tables([self._known, new_entries])

    def _encode_chunks(self, column: pa.Array) -> Ragged:
        """Concatenate chunks where safe, encode them, and split the ids again by byte offset."""
        chunks = Ragged.from_binary(column)
        is_text_start = ~find_chunk_boundaries(chunks.values)[chunks.bounds]
        is_text_start[:: self._CHUNKS_PER_TEXT] = True
        texts = Ragged(chunks.values, chunks.bounds[is_text_start]).to_binary()
        encoded = self._encode_texts(texts.cast(pa.large_string()).to_pylist())
        ids = np.fromiter(chain.from_iterable(encoded), TOKEN_ID)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_sizes[ids]), chunks.bounds),
        )
