"""Vectorised BPE token counting for short pre-tokens encoded as keys (see :func:`pretokens.encode_keys`)."""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd

from tillstream.llm.pretokens import KEY_BYTES, equal_keys, key_slots

# A merge priority packs a pair's rank above its position bits, so the minimum is the leftmost pair of lowest rank.
_POSITION_BITS = (KEY_BYTES - 1).bit_length()
_NO_MERGE = np.uint32(2**32 - KEY_BYTES)
_NO_BYTE = 256


class MergeTable:
    """Lookup tables for the token id of each byte and the merged id of each token pair, in rank order."""

    def __init__(self, byte_ids: Sequence[int], merges: Mapping[tuple[int, int], int]):
        pairs = np.array(list(merges), np.int64).reshape(-1, 2)
        self._merged = np.array(list(merges.values()), np.int64)
        self._no_token = (
            max(*byte_ids, pairs.max(initial=0), self._merged.max(initial=0)) + 1
        )
        self._pairs = pd.Index(self._pair_numbers(*pairs.T))
        self._byte_ids = np.array([*byte_ids, self._no_token])
        self._byte_turns = self._turns(self._byte_ids[:, None], self._byte_ids)

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * (self._no_token + 1) + right).ravel()

    def _turns(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return merge priorities at position 0. An unmergeable pair has rank -1, which wraps to ``_NO_MERGE``."""
        return (
            self._pairs.get_indexer(self._pair_numbers(left, right)).astype(np.uint32)
            << _POSITION_BITS
        )

    def lengths(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token. Each iteration applies the next merge to every pre-token."""
        n_keys = len(keys)
        key_bytes = keys.view(np.uint8).T.astype(np.int32, order="C")
        lengths = key_bytes[-1].astype(np.int64)
        positions = np.arange(KEY_BYTES, dtype=np.uint32)[:, None]
        # Each column is a pre-token. Its last position is always empty and acts as the sentinel at both ends.
        key_bytes = np.where(positions < lengths, key_bytes, _NO_BYTE)
        priorities = (
            self._byte_turns.take(
                key_bytes * (_NO_BYTE + 1) + np.roll(key_bytes, -1, axis=0)
            )
            | positions
        ).ravel()
        tokens = self._byte_ids.take(key_bytes).ravel()
        prev_indices = np.arange(-n_keys, len(tokens) - n_keys)
        next_indices = np.arange(n_keys, len(tokens) + n_keys)
        while True:
            min_priorities = priorities.reshape(KEY_BYTES, n_keys).min(axis=0)
            active = np.flatnonzero(min_priorities < _NO_MERGE)
            if not len(active):
                return lengths
            min_priorities = min_priorities.take(active).astype(np.int64)
            left = (min_priorities & KEY_BYTES - 1) * n_keys + active
            before = prev_indices.take(left)
            right = next_indices.take(left)
            after = next_indices.take(right)
            tokens[left], priorities[right] = (
                self._merged.take(min_priorities >> _POSITION_BITS),
                _NO_MERGE,
            )
            next_indices[left], prev_indices[after] = after, left
            starts = np.concatenate((before, left))
            ends = np.concatenate((left, after))
            priorities[starts] = (
                self._turns(tokens.take(starts), tokens.take(ends))
                | priorities.take(starts) & KEY_BYTES - 1
            )
            lengths[active] -= 1


class LengthCache:
    """A two-way set-associative LRU cache of ``compute_lengths`` results, holding up to ``entries`` keys."""

    def __init__(
        self, compute_lengths: Callable[[np.ndarray], np.ndarray], entries: int
    ):
        self._measure = compute_lengths
        self._newer, self._older = np.zeros((2, entries // 2, 3), np.uint64)

    def lengths(self, keys: np.ndarray) -> np.ndarray:
        slots = key_slots(keys, len(self._newer))
        newer = self._newer.take(slots, axis=0)
        older = self._older.take(slots, axis=0)
        is_newer = equal_keys(newer, keys)
        lengths = np.where(is_newer, newer[:, 2], older[:, 2] * equal_keys(older, keys))
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._measure(keys.take(misses, axis=0))
        promoted = np.flatnonzero(~is_newer)
        _rows_as_scalars(self._older)[slots[promoted]] = _rows_as_scalars(newer)[
            promoted
        ]
        _rows_as_scalars(self._newer)[slots[promoted]] = _rows_as_scalars(
            np.column_stack((keys, lengths))
        )[promoted]
        return lengths.view(np.int64)


def _rows_as_scalars(matrix: np.ndarray) -> np.ndarray:
    """View each row as one scalar, so that writes to the same index cannot mix values from different rows."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")[:, 0]
