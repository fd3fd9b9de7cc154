"""Weighted apportionment of a total, subject to per-party caps."""

import numpy as np


def allocate_capped_shares(
    amount: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``amount`` by weight, redistributing any excess over a cap to the other parties."""
    shares = np.zeros(len(weights))
    order = np.flatnonzero(weights > 0)
    order = order[np.argsort(caps[order] / weights[order], kind="stable")]
    remaining_weights = np.cumsum(weights[order][::-1])[::-1]
    for party, remaining_weight in zip(order, remaining_weights, strict=True):
        shares[party] = min(caps[party], amount * weights[party] / remaining_weight)
        amount -= shares[party]
    return shares


def allocate_sainte_lague(
    seats: int, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate each seat to the party with the highest quotient ``weight / (2 * seats_won + 1)``.

    Parties at their cap or with zero weight are skipped, and ties go to the lower index. The lowest
    winning quotient is found by bisection, so the runtime doesn't grow with the number of seats.
    """
    caps = np.where(weights > 0, caps, 0).astype(np.int64)
    if seats >= caps.sum():
        return caps

    def count_seats(quotient: float) -> np.ndarray:
        count = np.minimum(np.floor((weights / quotient + 1) / 2), caps).astype(
            np.int64
        )
        # Rounding can leave the count off by one, which would break a tie for the wrong party.
        count -= (count > 0) & (weights / (2 * count - 1) < quotient)
        return count + ((count < caps) & (weights / (2 * count + 1) >= quotient))

    low = weights[weights > 0].min() / (2 * caps.max() + 1)
    high = 2.0 * weights.max()
    while low < (mid := (low + high) / 2) < high:
        low, high = (mid, high) if count_seats(mid).sum() > seats else (low, mid)
    allocation = count_seats(high)
    tied = np.flatnonzero(count_seats(low) > allocation)
    allocation[tied[: seats - allocation.sum()]] += 1
    return allocation
