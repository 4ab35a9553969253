"""Sparse suffix sorting of a byte buffer using hash-based comparisons.

Polynomial prefix hashes test substring equality in constant time. A binary search then finds the longest common prefix
(LCP) of two suffixes, and the next byte determines their order. Each step is vectorized over all pairs with NumPy.

Hashes can collide, so the final order is verified against the bytes and the sort is retried with a new base on failure.
"""

from collections.abc import Iterable

import numpy as np

from wardhouse.llm.words import odd_multiplier

_PRIME = 2**31 - 1
BASES = tuple(int(odd_multiplier(index)) % _PRIME for index in range(16))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [
                powers,
                powers[: count - len(powers)] * pow(base, len(powers), _PRIME) % _PRIME,
            ]
        )
    return powers


class _Suffixes:
    """Substrings of `data` defined by start offsets and lengths. Methods take arrays of suffix indices."""

    def __init__(
        self, data: bytes, starts: np.ndarray, lengths: np.ndarray, base: int
    ) -> None:
        self._data = data
        self._starts = starts
        self._lengths = lengths
        self._bytes = np.frombuffer(data + b"\0", np.uint8)
        self._powers = _powers(base, len(self._bytes))
        # The prefix sums may overflow, but their differences are exact for any substring under 16 MiB.
        self._sums = np.concatenate([[0], np.cumsum(self._bytes * self._powers)])

    def _hashes_agree(
        self, left: np.ndarray, right: np.ndarray, length: np.ndarray
    ) -> np.ndarray:
        def scaled_hash(start: np.ndarray, exponent: np.ndarray) -> np.ndarray:
            return (
                (self._sums[start + length] - self._sums[start])
                % _PRIME
                * self._powers[exponent]
            )

        return (scaled_hash(left, right) - scaled_hash(right, left)) % _PRIME == 0

    def common_length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair. A hash collision can cause an overestimate."""
        lcp = np.minimum(self._lengths[a], self._lengths[b])
        mismatches = np.flatnonzero(
            ~self._hashes_agree(self._starts[a], self._starts[b], lcp)
        )
        left = self._starts[a[mismatches]]
        right = self._starts[b[mismatches]]
        low = np.zeros_like(mismatches)
        high = lcp[mismatches] - 1
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high + 1) // 2
            is_match = self._hashes_agree(left, right, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        lcp[mismatches] = low
        return lcp

    def precede(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether `a` sorts strictly before `b` for each pair, given their LCP lengths."""

        def next_byte(suffixes: np.ndarray) -> np.ndarray:
            byte_values = self._bytes[self._starts[suffixes] + lcp].astype(np.int16)
            return np.where(lcp < self._lengths[suffixes], byte_values, -1)

        return next_byte(a) < next_byte(b)

    def truly_agree(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Return whether the first `lcp` bytes of every pair match, comparing bytes rather than hashes."""
        pairs = zip(
            self._starts[a].tolist(),
            self._starts[b].tolist(),
            lcp.tolist(),
            strict=True,
        )
        return all(
            self._data[left : left + n] == self._data[right : right + n]
            for left, right, n in pairs
        )


def _mergesort(suffixes: _Suffixes, groups: np.ndarray) -> np.ndarray:
    """Merge sort each group bottom-up, binary searching the left run for each right-run suffix's insertion point."""
    order = np.arange(len(groups))
    rank = order - np.searchsorted(groups, groups)
    width = 1
    while len(right_indices := np.flatnonzero(rank & width)):
        run_start = right_indices - rank[right_indices] % width
        low, high = run_start - width, run_start.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            right = order[right_indices[active]]
            left = order[mid]
            is_before = suffixes.precede(
                right, left, suffixes.common_length(right, left)
            )
            high[active[is_before]], low[active[~is_before]] = (
                mid[is_before],
                mid[~is_before] + 1,
            )
        # Hash collisions can leave insertion points out of order. A running maximum keeps `order` a permutation.
        from_right = np.zeros(len(order), bool)
        from_right[np.maximum.accumulate(low) + right_indices - run_start] = True
        order[from_right], order[~from_right] = order[right_indices], np.delete(
            order, right_indices
        )
        width *= 2
    return order


def sort_suffixes(
    data: bytes,
    starts: np.ndarray,
    lengths: np.ndarray,
    groups: np.ndarray,
    bases: Iterable[int] = BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes within each group, returning the sort order and each suffix's LCP length with its predecessor.

    `groups` must be sorted. The first suffix of each group has an LCP length of -1.
    """
    successor_indices = np.flatnonzero(groups[1:] == groups[:-1]) + 1
    for base in bases:
        suffixes = _Suffixes(data, starts, lengths, base)
        order = _mergesort(suffixes, groups)
        previous = order[successor_indices - 1]
        current = order[successor_indices]
        lcp = suffixes.common_length(previous, current)
        if (
            suffixes.truly_agree(previous, current, lcp)
            and not suffixes.precede(current, previous, lcp).any()
        ):
            lcp_array = np.full(len(order), -1)
            lcp_array[successor_indices] = lcp
            return order, lcp_array
    raise ArithmeticError("hashes collided under every base")


def longest_matches(order: np.ndarray, lcp_array: np.ndarray) -> np.ndarray:
    """Return each suffix's maximum LCP length within its group. The best match is always adjacent in sort order."""
    max_lcp = np.empty_like(lcp_array)
    max_lcp[order] = np.maximum(lcp_array, np.roll(lcp_array, -1))
    return max_lcp
