"""Sparse suffix sorting of a byte array using hash-based comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over these
hashes finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order,
so a comparison takes logarithmic time. A mergesort uses these comparisons. Its output is verified against
the raw bytes, and a hash collision triggers a retry with another base, so the result is always exact.
"""

from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gapcast.llm.ragged import ranges, run_start_mask, run_lengths

_ATTEMPTS = 3
_MIN_POWER_BITS = 21
_COMPARE_CHUNK_BYTES = 1 << 23


@lru_cache(maxsize=1)
def _hash_powers(seed: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``2**bits`` powers of a random base of maximal order modulo ``2**64``, and those of its inverse."""
    base = 8 * int(np.random.default_rng(seed).integers(1 << 61)) + 5
    powers, inverse_powers = (
        np.full(1 << bits, factor, np.uint64).cumprod()
        for factor in (base, pow(base, -1, 1 << 64))
    )
    return powers * np.uint64(base), inverse_powers


class PrefixHashes:
    """Polynomial hashes of all substrings of ``data``; equal substrings have equal hashes regardless of position."""

    def __init__(self, data: np.ndarray, seed: int) -> None:
        self.data = data
        powers, self._falling = _hash_powers(
            seed, max(len(data).bit_length(), _MIN_POWER_BITS)
        )
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._falling[
            starts
        ]

    def of_all(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._falling[
            : len(self._sums) - length
        ]

    def common_extension(
        self, first: np.ndarray, second: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP length of each pair of suffixes, capped at ``limit``."""
        lcp = limit.copy()
        mismatched = np.flatnonzero(self.of(first, limit) != self.of(second, limit))
        first = first[mismatched]
        second = second[mismatched]
        high = limit[mismatched]
        low = np.zeros_like(high)
        for _ in range(int(high.max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            is_equal = self.of(first, middle) == self.of(second, middle)
            low = np.where(is_equal, middle, low)
            high = np.where(is_equal, high, middle)
        lcp[mismatched] = low
        return lcp


class ExactComparator:
    """Byte-by-byte alternative to :class:`PrefixHashes` comparisons: slower, but collision-free."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data

    def common_extension(
        self, first: np.ndarray, second: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        width = int(limit.max(initial=0)) + 1
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)
        lcp = limit.copy()
        chunk_size = max(1, _COMPARE_CHUNK_BYTES // width)
        for start in range(0, len(limit), chunk_size):
            chunk = slice(start, start + chunk_size)
            is_mismatch = windows[first[chunk]] != windows[second[chunk]]
            is_mismatch[np.arange(len(is_mismatch)), limit[chunk]] = True
            lcp[chunk] = is_mismatch.argmax(axis=1)
        return lcp


Comparator = PrefixHashes | ExactComparator


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the strings ``data[start : start + length]`` within each run of equal ``groups``.

    Returns the adjacent pairs in sorted order, as two arrays of indices into ``starts``, and the
    LCP length of each pair.
    """
    successor_positions = np.flatnonzero(~run_start_mask(groups))
    for attempt in range(_ATTEMPTS + 1):
        # Some strings of over a thousand bytes collide under every base, so the last attempt compares raw bytes.
        comparer = (
            PrefixHashes(data, seed + attempt)
            if attempt < _ATTEMPTS
            else ExactComparator(data)
        )
        order = _mergesort(comparer, starts, lengths, run_lengths(groups))
        predecessors = order[successor_positions - 1]
        successors = order[successor_positions]
        lcp, out_of_order = _compare(
            ExactComparator(data), starts, lengths, successors, predecessors
        )
        if not out_of_order.any():
            break
    return predecessors, successors, lcp


def _compare(
    comparer: Comparator,
    starts: np.ndarray,
    lengths: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP length of each pair of strings, and whether the first sorts strictly before the second."""
    limit = np.minimum(lengths[first], lengths[second])
    lcp = comparer.common_extension(starts[first], starts[second], limit)
    first_bytes, second_bytes = (
        comparer.data.take(starts[side] + lcp, mode="clip") for side in (first, second)
    )
    return lcp, np.where(
        lcp < limit, first_bytes < second_bytes, lengths[first] < lengths[second]
    )


def _mergesort(
    comparer: Comparator, starts: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the indices that sort each group, using a stable bottom-up mergesort vectorized across groups.

    To merge two runs, a binary search finds the insertion point in the left run for each string of the
    right run; the strings of the left run then fill the remaining positions in order.
    """
    order = np.arange(len(starts))
    group_positions = ranges(0, sizes)
    for level in range(int(sizes.max(initial=1) - 1).bit_length()):
        width = 1 << level
        in_right_run = (group_positions & width) > 0
        right_indices = np.flatnonzero(in_right_run)
        run_offsets = group_positions[right_indices] & (width - 1)
        high = right_indices - run_offsets
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            _, is_less = _compare(
                comparer, starts, lengths, order[right_indices[active]], order[middle]
            )
            high[active[is_less]] = middle[is_less]
            low[active[~is_less]] = middle[~is_less] + 1
        merged = np.full_like(order, -1)
        merged[low + run_offsets] = order[right_indices]
        merged[merged < 0] = order[~in_right_run]
        order = merged
    return order
