"""Byte-level BPE vocabularies that are broadcast to executors.

Only the file content is broadcast. Each Python worker lazily builds the derived structures and reuses them across
tasks, along with a cache of encoded pre-tokens.
"""

import base64
import codecs
import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from tillstream.llm import pretokens
from tillstream.llm.arrays import get_byte_buffers
from tillstream.llm.merges import LengthCache, MergeTable

_MAX_FILE_BYTES = 64 << 20
_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_LENGTH = 64
_MERGE_BATCH_SIZE = 1 << 13

# The JSON format maps non-printable bytes and the space character to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_MERGE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _read_vocabulary_file(path: str) -> str:
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    return Path(path).read_text(encoding="utf-8")


def _with_cache[T](encode: Callable[[bytes], T]) -> Callable[[pa.Array], list[T]]:
    """Return a function that applies ``encode`` to each pre-token, using a bounded LRU cache for short ones."""
    cached_encode = lru_cache(_MAX_CACHE_ENTRIES)(encode)
    return lambda pieces: [
        cached_encode(piece) if len(piece) <= _MAX_CACHED_LENGTH else encode(piece)
        for piece in pieces.to_numpy(zero_copy_only=False)
    ]


class RankVocabulary:
    """Vocabulary loaded from a ``.tiktoken`` file, where each line holds a base64 token and its rank (token ID)."""

    def __init__(self, path: str):
        self._content = _read_vocabulary_file(path)
        self.size = max(self._ranks().values()) + 1

    def _ranks(self) -> dict[bytes, int]:
        fields = self._content.split()
        return dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes, indexed by token ID."""
        tokens_by_id = {rank: token for token, rank in self._ranks().items()}
        return pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(self.size)], pa.binary()
        )

    @cached_property
    def _packed_ids(self) -> Callable[[pa.Array], list[bytes]]:
        encoder = tiktoken.Encoding(
            "pieces",
            pat_str=r"(?s).+",
            mergeable_ranks=self._ranks(),
            special_tokens={},
        )
        return _with_cache(
            lambda piece: np.array(
                encoder.encode_ordinary(piece.decode()), np.int32
            ).tobytes()
        )

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens, returning a flat array of token IDs and each pre-token's offset into it."""
        dict_array = pieces.dictionary_encode()
        packed_ids = pa.array(
            self._packed_ids(dict_array.dictionary), pa.large_binary()
        )
        data, offsets = get_byte_buffers(packed_ids.take(dict_array.indices))
        return data.view(np.int32), offsets // 4


class MergeVocabulary:
    """Byte-level BPE vocabulary in the tokenizers library's JSON format, with standard pre-tokenization."""

    def __init__(self, path: str):
        self._content = _read_vocabulary_file(path)
        config = json.loads(self._content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_supported = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        )
        if not is_supported:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.special_strings = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )

    def lengths(self, pieces: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token, merging short ones in batches and encoding the rest individually."""
        keys = pretokens.encode_keys(pieces)
        lengths = np.zeros(len(pieces), np.int64)
        if self._all_at_once:
            short_idx = np.flatnonzero(pretokens.is_complete_key(keys))
            for batch_idx in np.array_split(
                short_idx, len(short_idx) // _MERGE_BATCH_SIZE + 1
            ):
                lengths[batch_idx] = self._all_at_once.lengths(
                    keys.take(batch_idx, axis=0)
                )
        fallback_idx = np.flatnonzero(lengths == 0)
        if len(fallback_idx):
            dict_array = pieces.take(fallback_idx).dictionary_encode()
            lengths[fallback_idx] = np.take(
                self._one_by_one(dict_array.dictionary), dict_array.indices.to_numpy()
            )
        return lengths

    @cached_property
    def _all_at_once(self) -> LengthCache | None:
        """Vectorized token counter, or None if the model has missing bytes, duplicate merges or extra BPE options."""
        model = json.loads(self._content)["model"]
        ids = model["vocab"]
        if (
            "merges" not in model
            or any(map(model.get, _MERGE_OPTIONS))
            or not all(map(ids.__contains__, _BYTE_TO_UNICODE))
        ):
            return None
        # Older files store each merge pair as a line of text and may start with a version header.
        raw_merges = (merge for merge in model["merges"] if merge[:8] != "#version")
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in raw_merges
        ]
        merges = {(ids[left], ids[right]): ids[left + right] for left, right in pairs}
        if len(merges) < len(pairs):
            return None
        return LengthCache(
            MergeTable([ids[char] for char in _BYTE_TO_UNICODE], merges).lengths,
            _MAX_CACHE_ENTRIES,
        )

    @cached_property
    def _one_by_one(self) -> Callable[[pa.Array], list[int]]:
        model = Tokenizer.from_str(self._content).model
        return _with_cache(
            lambda piece: len(
                model.tokenize(
                    codecs.charmap_decode(piece, "strict", _BYTE_TO_UNICODE)[0]
                )
            )
        )
