"""Shingle sets and their HyperMinHash sketches (Yu and Weber, "MinHash in LogLog space").

The leading bits of a shingle's hash select one of 256 buckets. Each bucket's minimum hash is stored
like a small float in one 16-bit register: its leading-zero count and a 10-bit mantissa.
"""

import math

import numpy as np
import pyarrow as pa

from listenlake.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    run_bounds,
)
from listenlake.llm.words import Words, hash_windows

BUCKETS = 256
REGISTER = np.dtype("<u2")
_MANTISSA_BITS = 10
_EMPTY = 0
_MAX_BANDS = 64

# Probability that LSH banding, or the Jaccard estimate, misses a pair exactly at the threshold.
_BANDING_FALSE_NEGATIVE_RATE = 1e-6
_ESTIMATE_FALSE_NEGATIVE_RATE = 1e-7

# For each bucket, a fixed random order in which to probe the others for a non-empty register.
_DENSIFY_PROBE_ORDER = (
    mix64(np.arange(BUCKETS**2, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort()
    .astype("u1")
)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct ``width``-word shingle hashes, after ASCII lowercasing.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    raw = Ragged.from_binary(texts)
    is_upper = (raw.values >= ord("A")) & (raw.values <= ord("Z"))
    words = Words.split(Ragged(raw.values + is_upper * np.uint8(32), raw.bounds))
    # Zero padding between texts stops a short text's only shingle from extending into the next.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = Ragged(
        hash_windows(padded, width)[concat_ranges(offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )
    for row in shingles:
        row.sort()
    is_new = np.ones(len(shingles.values) + 1, bool)
    is_new[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_new[shingles.bounds] = True
    return shingles.where(is_new[:-1])


def sketch(sets: Ragged) -> np.ndarray:
    """Compute one row of HyperMinHash registers for each sorted set of hashes."""
    register_indices = sets.owners * BUCKETS + (sets.values >> 56).view(np.int64)
    min_indices = run_bounds(register_indices)[:-1]
    fraction, exponent = np.frexp(
        (sets.values[min_indices] << 8 >> 11 | 1).astype(np.float64)
    )
    zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    registers = np.full(len(sets) * BUCKETS, _EMPTY, REGISTER)
    registers[register_indices[min_indices]] = (zeros + 1) << _MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from non-empty ones so that LSH bands stay selective for short texts."""
    dense = registers.copy()
    rows, buckets = np.nonzero(
        (registers == _EMPTY) & registers.any(axis=1, keepdims=True)
    )
    for source_buckets in _DENSIFY_PROBE_ORDER.T:
        if not len(rows):
            break
        dense[rows, buckets] = fill_values = registers[rows, source_buckets[buckets]]
        rows = rows[fill_values == _EMPTY]
        buckets = buckets[fill_values == _EMPTY]
    return dense


def band_width(threshold: float) -> int:
    """Return the widest band, in registers, that meets the false negative rate at ``threshold``."""
    for width in range(BUCKETS // 8, BUCKETS // _MAX_BANDS - 1, -1):
        if (1 - threshold**width) ** (BUCKETS // width) <= _BANDING_FALSE_NEGATIVE_RATE:
            return width
    raise ValueError(
        f"{BUCKETS} buckets cannot reliably find a similarity of {threshold}"
    )


def estimate_jaccard(
    query: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's estimated Jaccard similarity to ``query`` and the bucket count used.

    Different minima with the same leading-zero count share a mantissa with probability 2^-10, so
    the buckets that differ only in mantissa are used to correct for accidental collisions.
    """
    num_used = ((candidates | query) != _EMPTY).sum(axis=1)
    difference = candidates ^ query
    num_equal = (difference == 0).sum(axis=1)
    mantissa_mismatches = (difference < 2**_MANTISSA_BITS).sum(axis=1) - num_equal
    matches = (
        num_equal - (BUCKETS - num_used) - mantissa_mismatches / (2**_MANTISSA_BITS - 1)
    )
    return np.maximum(matches, 0) / np.maximum(num_used, 1), num_used


def may_reach_threshold(
    query: np.ndarray, candidates: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the candidates that may reach ``threshold``, using the Chernoff bound."""
    estimate, num_buckets = estimate_jaccard(query, candidates)
    p = min(threshold, 1 - 1e-9)
    p_hat = np.clip(estimate, 1e-9, p)
    kl_divergence = p_hat * np.log(p_hat / p) + (1 - p_hat) * np.log(
        (1 - p_hat) / (1 - p)
    )
    return num_buckets * kl_divergence <= -math.log(_ESTIMATE_FALSE_NEGATIVE_RATE)
