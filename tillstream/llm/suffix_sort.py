"""Build sparse suffix arrays with merge sort, using polynomial prefix hashes to compare suffixes.

Prefix hashes allow constant-time equality checks between substrings. A binary search finds the longest common
prefix (LCP) of two suffixes and the next byte determines their order, so comparisons take logarithmic time even
for long matches. The result is validated against the raw bytes and re-sorted in the rare case of a hash collision.
"""

from collections.abc import Callable, Sequence
from os.path import commonprefix

import numpy as np

from tillstream.llm.arrays import GOLDEN_GAMMA, enumerate_rows

CommonPrefixLengths = Callable[[np.ndarray, np.ndarray], np.ndarray]


def suffix_array(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    group_offsets: np.ndarray,
    base: int = GOLDEN_GAMMA,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes ``data[starts[i]:ends[i]]`` within each group defined by ``group_offsets``.

    Returns the sorted indices and each suffix's LCP length with its predecessor, or -1 for the first suffix in a
    group. Both are exact for any odd ``base``.
    """
    suffixes = _Suffixes(data, starts, ends, group_offsets, base)
    order, lcp = suffixes.sort(suffixes.common_by_hash)
    # Some strings collide modulo 2**64 for every base, so retrying with a new base might never terminate.
    return (
        (order, lcp)
        if suffixes.confirms(order, lcp)
        else suffixes.sort(suffixes.common_by_bytes)
    )


class _Suffixes:
    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        group_offsets: np.ndarray,
        base: int,
    ):
        self._data = np.append(data, np.uint8(0))
        self._bytes = data.tobytes()
        self._starts = starts
        self._lengths = ends - starts
        self._groups = group_offsets
        powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self._scales = powers[starts]
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.multiply(powers[:-1], data, out=powers[:-1]), out=self._prefixes[1:]
        )

    def common_by_hash(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP length of each suffix pair by binary search over the prefix hashes."""
        max_length = np.minimum(self._lengths[left], self._lengths[right])
        left_start = self._starts[left]
        right_start = self._starts[right]
        left_prefix_hash = self._prefixes[left_start]
        right_prefix_hash = self._prefixes[right_start]
        left_scale = self._scales[left]
        right_scale = self._scales[right]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(max_length.max(initial=0)).bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), max_length)
            # Each hash is scaled by the base's power at its start offset. Cross-multiply to make them comparable.
            left_hash = (
                self._prefixes[left_start + candidate_lcp] - left_prefix_hash
            ) * right_scale
            right_hash = (
                self._prefixes[right_start + candidate_lcp] - right_prefix_hash
            ) * left_scale
            lcp = np.where(left_hash == right_hash, candidate_lcp, lcp)
        return lcp

    def common_by_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = zip(
            self._heads(left, self._lengths[left]),
            self._heads(right, self._lengths[right]),
        )
        return np.array([len(commonprefix(pair)) for pair in pairs], np.int64)

    def _heads(self, suffixes: np.ndarray, lengths: np.ndarray) -> Sequence[bytes]:
        starts = self._starts[suffixes]
        return [
            self._bytes[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]

    def _byte_at(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte at the given offset in each suffix, or -1 at the end of the suffix."""
        return np.where(
            offsets < self._lengths[suffixes],
            self._data[self._starts[suffixes] + offsets],
            np.int16(-1),
        )

    def sort(self, lcp_func: CommonPrefixLengths) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(self._groups)
        group, position = enumerate_rows(sizes)
        order, width = np.arange(len(group)), 1
        while width < sizes.max(initial=0):
            # Vectorize all merges at this level: for each suffix, count its predecessors in the sibling run.
            run = position // width
            group_start = self._groups[group]
            group_end = self._groups[group + 1]
            sibling_start = np.minimum(group_start + (run ^ 1) * width, group_end)
            insert_idx = self._bisect(
                order,
                sibling_start,
                np.minimum(sibling_start + width, group_end),
                run & 1,
                lcp_func,
            )
            merged = order.copy()
            merged[
                group_start
                + (run & ~1) * width
                + position % width
                + insert_idx
                - sibling_start
            ] = order
            order, width = merged, 2 * width
        lcp = np.full(len(order), -1)
        non_first_idx = np.flatnonzero(position)
        lcp[non_first_idx] = lcp_func(order[non_first_idx - 1], order[non_first_idx])
        return order, lcp

    def _bisect(
        self,
        order: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        after_ties: np.ndarray,
        lcp_func: CommonPrefixLengths,
    ) -> np.ndarray:
        """Find the insertion point of each suffix ``order[i]`` in the sorted run ``order[low[i]:high[i]]``."""
        low, high, active = low.copy(), high.copy(), np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            target, pivot = order[active], order[middle]
            lcp = lcp_func(target, pivot)
            sorts_after = self._byte_at(target, lcp) + after_ties[
                active
            ] > self._byte_at(pivot, lcp)
            low[active[sorts_after]], high[active[~sorts_after]] = (
                middle[sorts_after] + 1,
                middle[~sorts_after],
            )
            active = active[low[active] < high[active]]
        return low

    def confirms(self, order: np.ndarray, lcp: np.ndarray) -> bool:
        """Check that every suffix is present and that adjacent suffixes have the correct order and LCP length."""
        non_first_idx = np.flatnonzero(lcp >= 0)
        left = order[non_first_idx - 1]
        right = order[non_first_idx]
        pair_lcp = lcp[non_first_idx]
        left_byte = self._byte_at(left, pair_lcp)
        return bool(
            np.bincount(order, minlength=len(order)).all()
            and np.all((left_byte < self._byte_at(right, pair_lcp)) | (left_byte < 0))
            and self._heads(left, pair_lcp) == self._heads(right, pair_lcp)
        )
