r"""Vectorised pre-tokenization of a batch of texts for byte-level BPE.

Pre-tokens are the successive matches of the standard pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a given byte depends only on nearby bytes, so array operations can find all boundaries
many times faster than a regular expression.
"""

from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

from tillstream.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    mix64,
    sizes_to_offsets,
    get_byte_buffers,
)

KEY_BYTES = 16

_KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_character_classes() -> np.ndarray:
    """Map each code point to its class using the tokenizers' Unicode version, which differs from Python's."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.zeros(0x110000, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matcher = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes[
            _code_points(bytes(matcher.encode_ordinary(all_chars)).decode())
        ] = char_class
    return char_classes


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    char_classes = _build_character_classes()
    byte_classes = np.frombuffer(
        bytearray(data).translate(char_classes[:256]), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = _code_points(data[non_ascii].tobytes().decode())
    byte_classes[non_ascii] = np.repeat(
        char_classes[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return byte_classes


def boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the pre-token boundaries in a ragged array of UTF-8 texts, including its end position."""
    size = len(data)
    byte_classes = _classify_bytes(data)
    is_text_boundary = np.zeros(size + 1, bool)
    is_text_boundary[offsets] = True
    is_boundary = is_text_boundary.copy()
    is_boundary[1:size] |= byte_classes[1:] != byte_classes[:-1]

    # Split the last character off a whitespace run. If it is a plain space, attach it to the next pre-token.
    is_space = byte_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:size]
    is_prefix_space = is_last_space & (data[:-1] == ord(" "))
    is_boundary[: len(is_prefix_space)] |= is_prefix_space
    is_boundary[1:size] &= ~is_prefix_space
    last_space_positions = np.flatnonzero(is_last_space & ~is_prefix_space)
    for _ in range(2):
        last_space_positions -= data[last_space_positions] & 0xC0 == 0x80
    is_boundary[last_space_positions] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:size])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts as one binary array, along with each text's offset into it."""
    data, offsets = get_byte_buffers(texts)
    pretoken_offsets = np.flatnonzero(boundaries(data, offsets))
    return to_binary_array(data, pretoken_offsets), np.searchsorted(
        pretoken_offsets, offsets
    )


def encode_keys(pretokens: pa.Array) -> np.ndarray:
    """Encode each pre-token as two integers holding its first 15 bytes followed by its length, capped at 16."""
    data, offsets = get_byte_buffers(pretokens)
    sizes = np.minimum(np.diff(offsets), KEY_BYTES)
    windows = np.ndarray(
        len(data) + 1, f"V{KEY_BYTES}", np.pad(data, (0, KEY_BYTES)), strides=1
    )
    keys = windows[offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(sizes, axis=0)
    keys.view(np.uint8)[:, -1] = sizes
    return keys


def is_complete_key(keys: np.ndarray) -> np.ndarray:
    """Return whether each key holds its pre-token without truncation.

    This function and those below accept extra columns after the two key columns.
    """
    return keys.view(np.uint8)[:, KEY_BYTES - 1] < KEY_BYTES


def decode_keys(keys: np.ndarray) -> pa.Array:
    """Decode complete (untruncated) keys back into pre-tokens."""
    key_bytes = keys.view(np.uint8)[:, :KEY_BYTES]
    return to_binary_array(
        key_bytes[np.arange(KEY_BYTES) < key_bytes[:, -1:]],
        sizes_to_offsets(key_bytes[:, -1]),
    )


def equal_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, 0] == right[:, 0]) & (left[:, 1] == right[:, 1])


def hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix64(keys[:, 0] + keys[:, 1] * GOLDEN_GAMMA)


def key_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Return each key's hash table slot. ``num_slots`` must be a power of two."""
    return (hash_keys(keys) & num_slots - 1).view(np.int64)
