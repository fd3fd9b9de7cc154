"""Shortest-pack-first histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021).

Packs containing the same lengths are stored as one pattern with a count. Each length splits at most
one pattern and creates at most two, so the plan size depends on the capacity, not the corpus size.
"""

import heapq
from collections.abc import Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A layout shared by ``packs`` packs, each holding ``filled`` tokens.

    ``runs`` holds (length, copies) pairs in descending order of length.
    """

    filled: int
    runs: tuple[tuple[int, int], ...]
    packs: int

    def extended(self, length: int, num_packs: int) -> "Pattern":
        *prefix, (last_length, copies) = self.runs
        runs = (
            (*prefix, (last_length, copies + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return Pattern(self.filled + length, runs, num_packs)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign lengths in descending order to the shortest pack, or to a new one if they don't fit.

    Ties between equally short packs go to the one with the shorter leading lengths.
    """
    patterns: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        remaining = histogram[length]
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            assigned = min(remaining, shortest.packs)
            heapq.heappush(patterns, shortest.extended(length, assigned))
            if assigned < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - assigned)
                )
            remaining -= assigned
        # A new pack remains the shortest until this length no longer fits, so fill packs in bulk.
        full_packs, remainder = divmod(remaining, capacity // length)
        for copies, num_packs in ((capacity // length, full_packs), (remainder, 1)):
            if copies and num_packs:
                heapq.heappush(
                    patterns, Pattern(copies * length, ((length, copies),), num_packs)
                )
    return sorted(patterns, reverse=True)
