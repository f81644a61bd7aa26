"""NumPy helpers for hashing and ragged arrays. A ragged array is a flat array plus its row start offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def derive_hashes(hashes: np.ndarray, salts: np.ndarray | int) -> np.ndarray:
    """Derive a new hash from each hash and its non-negative integer salt."""
    return mix64(hashes + (np.atleast_1d(salts).astype(np.uint64) + 1) * GOLDEN_GAMMA)


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to uniform floats in [0, 1)."""
    return (hashes >> 11).view(np.int64) * 2.0**-53


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def enumerate_rows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within that row, given the row sizes."""
    row_idx = np.repeat(np.arange(len(sizes)), sizes)
    return row_idx, np.arange(len(row_idx)) - sizes_to_offsets(sizes)[row_idx]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of integers or booleans."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``values`` into runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def argsort_by_leading_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort hashes by their leading bits, and the sorted leading bits.

    The index is packed into the low bits because a direct sort is several times faster than an argsort.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    return (packed & (1 << index_bits) - 1).view(np.int64), packed >> index_bits


def group_duplicate_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array with one row per duplicated hash, holding the indices where it occurs."""
    order, leading_bits = argsort_by_leading_bits(hashes)
    candidates = order[_has_equal_neighbour(leading_bits)]
    candidates = candidates[np.argsort(hashes[candidates], kind="stable")]
    duplicate_idx = candidates[_has_equal_neighbour(hashes[candidates])]
    return duplicate_idx, run_offsets(hashes[duplicate_idx])


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(values) + 1, bool)
    equals_previous[1:-1] = values[1:] == values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def get_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array of any dtype to an Arrow binary array with one value per row."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
