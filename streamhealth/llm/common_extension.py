"""Vectorized longest common extension (LCE) queries over a sequence of words.

Only the suffixes at the positions of a difference cover are sorted (Burkhardt and Kärkkäinen,
2003). Any two positions reach sampled positions at some small common offset. From there, their
longest common prefix (LCP) is a range minimum query on the LCP array, answered by a sparse table.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Every residue modulo MODULUS is the difference of two elements of the cover.
MODULUS = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_IS_SAMPLED = np.isin(np.arange(2 * MODULUS) % MODULUS, DIFFERENCE_COVER)
_IS_SAMPLED_AT_OFFSET = sliding_window_view(_IS_SAMPLED, MODULUS)[:MODULUS]
# For each pair of residues, the smallest offset at which both positions are sampled.
_COMMON_SAMPLE_OFFSETS = (
    _IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET[None, :]
).argmax(axis=2)
_COVER_INDEX = np.cumsum(_IS_SAMPLED[:MODULUS]) - 1
_PAIR_BATCH_SIZE = 1 << 15


class CommonExtensionIndex:
    """Index for exact LCE queries over ``words``, an array of non-negative word IDs."""

    def __init__(self, words: np.ndarray) -> None:
        # Pad with unique negative sentinels so that every comparison stops at the end of the input.
        self._words = np.concatenate([words, -1 - np.arange(MODULUS)]).astype(np.int32)
        self._blocks = sliding_window_view(self._words, MODULUS)
        samples = (
            np.arange(0, len(words) + 1, MODULUS)[:, None] + DIFFERENCE_COVER
        ).ravel()
        samples = samples[samples <= len(words)]
        ranks_by_level = self._names_by_doubling(samples)
        self._ranks = ranks_by_level.pop()
        self._minima = _build_sparse_table(
            self._shared_by_neighbours(samples, ranks_by_level)
        )

    def lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length, in words, for each pair of distinct positions."""
        lengths = np.zeros(len(left), np.int64)
        matching = np.flatnonzero(self._words[left] == self._words[right])
        lengths[matching] = self._compare_blocks(left[matching], right[matching])
        offsets = _COMMON_SAMPLE_OFFSETS[
            left[matching] % MODULUS, right[matching] % MODULUS
        ]
        needs_lookup = lengths[matching] > offsets
        pending, offsets = matching[needs_lookup], offsets[needs_lookup]

        left_ranks, right_ranks = (
            self._ranks[_to_sample_index(side[pending] + offsets)]
            for side in (left, right)
        )
        low = np.minimum(left_ranks, right_ranks)
        high = np.maximum(left_ranks, right_ranks)
        level = np.frexp(high - low)[1] - 1
        range_minima = (
            self._minima[level, low],
            self._minima[level, high - (1 << level)],
        )
        lengths[pending] = offsets + np.minimum(*range_minima)
        return lengths

    def _names_by_doubling(self, samples: np.ndarray) -> list[np.ndarray]:
        """Rank the sampled suffixes by prefix doubling (1, 2, 4, ... blocks) until all differ."""
        keys = self._blocks[samples].view(f"V{4 * MODULUS}").ravel()
        ranks_by_level = []
        while True:
            distinct, ranks = np.unique(keys, return_inverse=True)
            ranks_by_level.append(ranks.astype(np.int32))
            if len(distinct) == len(samples):
                return ranks_by_level
            # The position one block after a sample is also sampled, one period of the cover later.
            stride = len(DIFFERENCE_COVER) << len(ranks_by_level) - 1
            keys = ranks << 32
            keys[:-stride] += ranks[stride:]

    def _shared_by_neighbours(
        self, samples: np.ndarray, ranks_by_level: list[np.ndarray]
    ) -> np.ndarray:
        """Return the LCP array: each sampled suffix's LCP with the next one in sorted order."""
        order = np.argsort(self._ranks)
        left, right = order[:-1], order[1:]
        for level in reversed(range(len(ranks_by_level))):
            skip = (ranks_by_level[level][left] == ranks_by_level[level][right]) * (
                len(DIFFERENCE_COVER) << level
            )
            left, right = left + skip, right + skip
        remainder = self._compare_blocks(samples[left], samples[right])
        return samples[left] - samples[order[:-1]] + remainder

    def _compare_blocks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return LCP lengths by direct word comparison, capped at ``MODULUS``."""
        lengths = np.empty(len(left), np.int64)
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            mismatches = self._blocks[left[batch]] != self._blocks[right[batch]]
            lengths[batch] = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), MODULUS
            )
        return lengths


def _to_sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // MODULUS * len(DIFFERENCE_COVER) + _COVER_INDEX[positions % MODULUS]
    )


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range minimum table. Row k holds the minimum of each full window of 2^k values."""
    table = np.zeros((max(len(values).bit_length(), 1), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
