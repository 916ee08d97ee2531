"""Split batches of UTF-8 texts into words and compute 64-bit hashes of words and n-grams."""

from dataclasses import dataclass

import numpy as np

from listenlake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each ``data[start:end]`` slice in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_block(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - offset
        return (
            mix64(u64_view[offset] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.view("u8") * GOLDEN_GAMMA
        )

    hashes = hash_block(starts, ends)
    multiblock_idx = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[multiblock_idx] - starts[multiblock_idx] - 1) // 8
    slice_idx = np.repeat(multiblock_idx, extra_blocks)
    block_hashes = mix64(
        hash_block(
            starts[slice_idx] + 8 * concat_ranges(1, extra_blocks), ends[slice_idx]
        )
    )
    hashes[multiblock_idx] += Ragged(
        block_hashes, lengths_to_offsets(extra_blocks)
    ).sums(np.uint64)
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding at the end."""
    windows = hashes.copy()
    for shift in range(1, width):
        windows *= GOLDEN_GAMMA
        windows[:-shift] += hashes[shift:]
    return mix64(windows)


@dataclass(frozen=True)
class Words:
    """Word spans: word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``bounds[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> "Words":
        """Split texts into runs of bytes selected by ``word_mask`` (default: non-whitespace)."""
        word_mask = ~is_space(texts.values) if word_mask is None else word_mask
        starts, ends = Ragged(word_mask, texts.bounds).runs()
        return cls(texts.values, starts, ends, np.searchsorted(starts, texts.bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> Ragged:
        """Return the starting word indices of all full ``width``-word windows in each text."""
        num_windows = np.maximum(self.counts - width + 1, 0)
        return Ragged(
            concat_ranges(self.bounds[:-1], num_windows),
            lengths_to_offsets(num_windows),
        )
