"""Word tokenization and hashing for batches of texts, backed by flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillstream.llm.arrays import (
    GOLDEN_GAMMA,
    derive_hashes,
    enumerate_rows,
    mix64,
    sizes_to_offsets,
    get_byte_buffers,
)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([256**size - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedWords:
    """Texts split on ASCII whitespace. Text ``i`` has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``size``-word shingle. Shorter texts produce one shingle."""
        return hash_shingles(self.hashes, self.offsets, size)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, splitting like :class:`TokenizedWords` but building no vocabulary."""
    data, offsets = get_byte_buffers(texts)
    # Insert a space before each text so that words cannot span text boundaries.
    padded = np.pad(
        np.insert(data, offsets[:-1], ord(" ")),
        (0, _CHUNK_BYTES),
        constant_values=ord(" "),
    )
    is_space = (padded == ord(" ")) | (
        padded - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]

    chunks = np.ndarray(len(padded) - _CHUNK_BYTES + 1, "<u8", padded, strides=1)
    hashes = mix64(chunks[starts] & _CHUNK_MASKS.take(sizes, mode="clip"))
    long_word_idx = np.flatnonzero(sizes > _CHUNK_BYTES)
    word_idx, chunk_idx = enumerate_rows((sizes[long_word_idx] - 1) // _CHUNK_BYTES)
    word_idx = long_word_idx[word_idx]
    chunk_offsets = (chunk_idx + 1) * _CHUNK_BYTES
    tail_chunks = chunks[starts[word_idx] + chunk_offsets] & _CHUNK_MASKS.take(
        sizes.take(word_idx) - chunk_offsets, mode="clip"
    )
    np.add.at(hashes, word_idx, derive_hashes(mix64(tail_chunks), chunk_idx))
    return derive_hashes(hashes, sizes), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each ``size``-item shingle in a ragged array. Shorter rows get one shingle."""
    counts = np.diff(offsets)
    pad_lengths = np.maximum(size - counts, 0)
    padded = np.insert(hashes, np.repeat(offsets[1:], pad_lengths), 0)
    window_hashes = np.zeros(max(len(padded) - size + 1, 0), np.uint64)
    for step in range(size):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[step : step + len(window_hashes)]
    row_idx = np.repeat(np.arange(len(counts)), counts + pad_lengths - size + 1)
    return row_idx, mix64(
        window_hashes.take(np.arange(len(row_idx)) + (size - 1) * row_idx)
    )
