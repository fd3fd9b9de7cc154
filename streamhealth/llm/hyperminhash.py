"""Vectorized HyperMinHash sketches (Yu and Weber, 2017) for batches of hash sets.

The top bits of a hash select its bucket. Each bucket stores its minimum hash in a 16-bit register,
as the leading zero count and the bits after the first set bit. Zero marks an empty bucket.
"""

import numpy as np

from streamhealth.llm.hashing import GOLDEN_GAMMA, RaggedArray, mix64

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used after the bucket bits; a double represents them exactly.
_VALUE_BITS = 52

# Probe sequence for each bucket, used to find a non-empty register to copy during densification.
_DENSIFICATION_ORDER = np.argsort(
    mix64(np.arange(1, NUM_BUCKETS * NUM_BUCKETS + 1, dtype=np.uint64)).reshape(
        NUM_BUCKETS, -1
    )
)


def compute_sketches(hash_sets: RaggedArray) -> np.ndarray:
    """Return one row of registers per set. Each set must be sorted ascending."""
    register_ids = hash_sets.owners * NUM_BUCKETS + (
        hash_sets.values >> 64 - BUCKET_BITS
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(register_ids, prepend=-1))
    values = (hash_sets.values[min_indices] << BUCKET_BITS) >> 64 - _VALUE_BITS
    fractions, exponents = np.frexp(np.maximum(values, 1).astype(np.float64))
    leading_zeros = _VALUE_BITS - exponents
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(hash_sets.counts), NUM_BUCKETS), np.uint16)
    registers.ravel()[register_ids[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissas
    return registers


def compute_band_keys(
    registers: np.ndarray, num_bands: int, rows_per_band: int
) -> np.ndarray:
    """Return an LSH key for each band of registers. Similar sets are likely to share a key.

    Sketches are densified first: each empty bucket copies the first non-empty bucket in its probe
    sequence (Shrivastava, 2017). Otherwise all short texts would collide on their empty bands.
    """
    dense = registers[:, : num_bands * rows_per_band].astype(np.uint64)
    set_indices, buckets = np.nonzero((dense == 0) & registers.any(axis=1)[:, None])
    for attempt in range(NUM_BUCKETS):
        if not len(set_indices):
            break
        probe_buckets = _DENSIFICATION_ORDER[buckets, attempt]
        probe_values = registers[set_indices, probe_buckets]
        dense[set_indices, buckets] = probe_values + (probe_buckets + 1 << 16)
        set_indices = set_indices[probe_values == 0]
        buckets = buckets[probe_values == 0]
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (len(registers), 1))
    for row in range(rows_per_band):
        keys = mix64(keys * GOLDEN_GAMMA + dense[:, row::rows_per_band])
    return keys


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and number of buckets compared per sketch pair.

    Truncated registers can match by chance, so the expected number of collisions is subtracted.
    """
    matches = ((left == right) & (left != 0)).sum(axis=1)
    occupied = np.maximum(((left != 0) | (right != 0)).sum(axis=1), 1)
    collisions = expected_collisions(left_sizes, right_sizes)
    return np.maximum(matches - collisions, 0) / occupied, occupied


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for disjoint sets of the given sizes."""
    log_survival = np.log1p(-(0.5 ** np.arange(_VALUE_BITS + 1)) / NUM_BUCKETS)

    def leading_zeros_pmf(sizes: np.ndarray) -> np.ndarray:
        return np.diff(np.exp(sizes[:, None] * log_survival), axis=1)

    p_same_zeros = leading_zeros_pmf(left_sizes) * leading_zeros_pmf(right_sizes)
    return NUM_BUCKETS * p_same_zeros.sum(axis=1) / (1 << MANTISSA_BITS)
