"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts without storing keys.

A count is quantized to a level on a logarithmic scale, and the key is inserted once for every level
up to its own. A lookup probes successive levels until one is absent, so the error is one-sided, and
each additional level of overestimation is far less likely than the last. All bits of an insertion
lie in one 64-bit word, and a key's levels occupy consecutive words from an offset that increases
with the key. Sorted keys therefore scan the filter sequentially, and a large filter causes few
extra cache misses. Keys must be uniformly distributed over 64 bits.
"""

import math
from dataclasses import dataclass

import numpy as np

from streamhealth.llm.hashing import GOLDEN_GAMMA, mix64

_BITS_PER_PROBE = 6
_ONE_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = (_ONE_BIT_MASKS[:, None] | _ONE_BIT_MASKS).ravel()


@dataclass(frozen=True)
class LogScale:
    """Quantization levels whose lower bounds grow by a factor of ``base``, and by at least one."""

    starts: np.ndarray
    values: np.ndarray

    @classmethod
    def with_base(cls, base: float) -> "LogScale":
        if base <= 1:
            raise ValueError("the base must be above 1")
        starts = [1]
        while starts[-1] < 1 << 56:
            starts.append(max(starts[-1] + 1, math.floor(starts[-1] * base)))
        edges = np.array(starts, np.float64)
        return cls(
            np.array(starts[:-1]), np.append(0, np.sqrt(edges[:-1] * (edges[1:] - 1)))
        )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize counts to levels.

        Level 0 is a count of 0. ``values[level]`` is the geometric midpoint of a level's range.
        """
        return np.searchsorted(self.starts, counts, side="right")


def build_bloom_filter(
    keys: np.ndarray, levels: np.ndarray, bits_per_insertion: int
) -> np.ndarray:
    """Build a filter sized for the given keys and return its array of 64-bit words."""
    words = np.zeros(int(levels.sum()) * bits_per_insertion // 64 + 1, np.uint64)
    level = 1
    while len(keys):
        word_indices, masks = _compute_probes(
            keys, np.array([level], np.uint64), len(words)
        )
        np.bitwise_or.at(words, word_indices, masks)
        keys = keys[levels > level]
        levels = levels[levels > level]
        level += 1
    return words


def lookup_levels(
    words: np.ndarray,
    keys: np.ndarray,
    max_level: int,
    extents: np.ndarray | None = None,
) -> np.ndarray:
    """Look up each key's level, capped at ``max_level`` but otherwise never underestimated.

    If ``words`` holds multiple filters, the two rows of ``extents`` give the offset and size of
    each key's filter. The few keys that keep matching are probed in growing batches of levels.
    """
    if extents is None:
        extents = np.broadcast_to(np.array([[0], [len(words)]]), (2, len(keys)))
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    num_probed = 0
    while len(active) and num_probed < max_level:
        probe_levels = np.arange(
            num_probed + 1, min(max(2 * num_probed, 1), max_level) + 1, dtype=np.uint64
        )
        word_indices, masks = _compute_probes(
            keys, probe_levels[:, None], extents[1].view(np.uint64)
        )
        present = words.take(word_indices + extents[0]) & masks == masks
        matched = np.flatnonzero(present.all(axis=0))
        num_probed = num_probed + len(probe_levels)
        if len(probe_levels) > 1:
            levels[active] += present.argmin(axis=0)
        active = active[matched]
        keys = keys[matched]
        extents = extents.take(matched, axis=1)
        levels[active] = num_probed
    return levels


def _compute_probes(
    keys: np.ndarray, levels: np.ndarray, size: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the word index and bit mask for each key at each level."""
    hashes = mix64(keys + levels * GOLDEN_GAMMA)
    word_indices = ((((keys >> 36) * size >> 28) + levels) % size).view(np.int64)
    masks = np.zeros(hashes.shape, np.uint64)
    for pair in range(_BITS_PER_PROBE // 2):
        masks |= _TWO_BIT_MASKS.take((hashes >> 12 * pair & 4095).view(np.int64))
    return word_indices, masks
