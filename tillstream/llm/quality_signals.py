"""Inputs to the quality classifier: heuristic labelling function votes and hashed features.

The heuristics are designed for languages that separate words with spaces.
"""

import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstream.llm.arrays import (
    to_binary_array,
    derive_hashes,
    get_byte_buffers,
    row_sums,
    run_offsets,
)
from tillstream.llm.label_model import ABSTAIN, BAD, GOOD
from tillstream.llm.words import TokenizedWords, hash_strings

# Treat every non-ASCII byte as a lowercase letter.
_SHAPE_OF_BYTE = np.arange(256, dtype=np.uint8)
_SHAPE_OF_BYTE[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_SHAPE_OF_BYTE[list(string.ascii_uppercase.encode())] = ord("A")
_SHAPE_OF_BYTE[list(string.digits.encode())] = ord("0")

_PHRASE_WORDS = 3
# Added to the word count in every ratio's denominator, so one or two words cannot mark a short text as low quality.
_SMOOTHING_COUNT = 10


def _distances_to_previous(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each item's distance to its previous occurrence in the same text, or 0 if there is none."""
    position_bits = max(len(hashes).bit_length(), 20)
    sorted_keys = np.sort(
        derive_hashes(hashes, text_indices) << position_bits
        | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = (sorted_keys & (1 << position_bits) - 1).view(np.int64)
    item_hashes = sorted_keys >> position_bits
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[1:]] = np.diff(positions) * (
        item_hashes[1:] == item_hashes[:-1]
    )
    return distances


class TextSignals(TokenizedWords):
    """Word shape and repetition signals for a batch of texts. For example, the shape of "Hello42!!" is "Aa0!!"."""

    @cached_property
    def _shapes(self) -> tuple[pa.Array, np.ndarray]:
        data, offsets = get_byte_buffers(self.vocabulary)
        shape_bytes = _SHAPE_OF_BYTE.take(data)
        keep_mask = (shape_bytes != np.roll(shape_bytes, 1)) | ~np.isin(
            shape_bytes, list(b"aA0")
        )
        keep_mask[offsets[:-1]] = True
        shapes = to_binary_array(
            shape_bytes[keep_mask], np.searchsorted(np.flatnonzero(keep_mask), offsets)
        ).dictionary_encode()
        return shapes.dictionary, shapes.indices.to_numpy()[self.codes]

    @cached_property
    def word_distances(self) -> np.ndarray:
        return _distances_to_previous(self.owners, self.hashes)

    @cached_property
    def phrase_distances(self) -> np.ndarray:
        """Distance from the phrase starting at each word to its previous occurrence, or 0 if there is none."""
        text_indices, hashes = self.shingles(_PHRASE_WORDS)
        positions = (
            self.offsets[text_indices]
            + np.arange(len(text_indices))
            - run_offsets(text_indices)[text_indices]
        )
        shingle_distances = _distances_to_previous(text_indices, hashes)
        distances = np.zeros(len(self.codes), np.int64)
        distances[positions[shingle_distances > 0]] = shingle_distances[
            shingle_distances > 0
        ]
        return distances

    def shaped(self, pattern: str) -> np.ndarray:
        """Return a mask of the words whose shape contains a match for the regex ``pattern``."""
        shapes, codes = self._shapes
        return pc.match_substring_regex(shapes, pattern).to_numpy(zero_copy_only=False)[
            codes
        ]

    def far_from(self, is_marker: np.ndarray, distance: int) -> np.ndarray:
        """Return a mask of the words more than ``distance`` past both the last marker and the start of their text."""
        positions = np.arange(len(self.codes))
        return (
            positions
            - np.maximum.accumulate(
                np.where(is_marker, positions, self.offsets[self.owners])
            )
            > distance
        )

    def shorter_than(self, num_chars: int) -> np.ndarray:
        return (pc.utf8_length(self.vocabulary).to_numpy() < num_chars)[self.codes]

    def features(self, num_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse feature matrix in COO format (rows, columns, values), sorted by row.

        Each word contributes four hashed features: the word, its shape, and the log-scaled distances to the previous
        occurrences of the word and its phrase. Each value is the square root of the feature's smoothed relative
        frequency in the text. The last column holds the smoothing pseudo-counts, so the model can learn a prior for
        short texts.
        """
        shapes, codes = self._shapes
        log_distances = [
            np.frexp(distances)[1]
            for distances in (self.word_distances, self.phrase_distances)
        ]
        feature_groups = (
            self.hashes % num_features,
            (hash_strings(shapes) % num_features)[codes],
            2 * log_distances[0],
            2 * log_distances[1] + 1,
        )
        prior_indices = np.repeat(
            np.arange(1, len(self.counts) + 1) * num_features - 1,
            len(feature_groups) * _SMOOTHING_COUNT,
        )
        flat_indices = np.sort(
            np.concatenate(
                [
                    prior_indices,
                    *(
                        self.owners * num_features + group.astype(np.int64)
                        for group in feature_groups
                    ),
                ]
            )
        )
        runs = run_offsets(flat_indices)
        rows, columns = np.divmod(flat_indices[runs[:-1]], num_features)
        return (
            rows,
            columns,
            np.sqrt(np.diff(runs) / (self.counts[rows] + _SMOOTHING_COUNT)),
        )


@dataclass(frozen=True)
class LabellingFunction:
    """Labels a text by the fraction of its words flagged by ``suspect``, abstaining between the two thresholds."""

    suspect: Callable[[TextSignals], np.ndarray]
    good_below: float
    bad_above: float

    def votes(self, signals: TextSignals) -> np.ndarray:
        flagged_ratio = row_sums(self.suspect(signals), signals.offsets) / (
            signals.counts + _SMOOTHING_COUNT
        )
        return np.select(
            [flagged_ratio < self.good_below, flagged_ratio > self.bad_above],
            [GOOD, BAD],
            ABSTAIN,
        )


# Each type of low-quality text triggers several of these, so their agreement is a proxy for ground-truth labels.
LABELLERS: Mapping[str, LabellingFunction] = {
    "symbols": LabellingFunction(
        lambda signals: signals.shaped(r"[#*$%&|<>^~{}\\]"), 0.05, 0.2
    ),
    "shouting": LabellingFunction(
        lambda signals: signals.shaped("^[^a]*A[^a]*$"), 0.15, 0.35
    ),
    "stacked_punctuation": LabellingFunction(
        lambda signals: signals.shaped("[^aA0]{2}"), 0.1, 0.3
    ),
    "no_letters": LabellingFunction(
        lambda signals: signals.shaped("^[^aA]*$"), 0.15, 0.3
    ),
    "not_plain_words": LabellingFunction(
        lambda signals: ~signals.shaped(r"""^["(]?(A|A?a)(['-]A?a)*[")]?[.,;:?!]?$"""),
        0.2,
        0.35,
    ),
    "stutter": LabellingFunction(
        lambda signals: np.isin(signals.word_distances, (1, 2)), 0.1, 0.25
    ),
    "narrow_vocabulary": LabellingFunction(
        lambda signals: (signals.word_distances > 0) & (signals.word_distances <= 50),
        0.35,
        0.45,
    ),
    "repeated_phrases": LabellingFunction(
        lambda signals: signals.phrase_distances > 0, 0.15, 0.45
    ),
    "endless_sentences": LabellingFunction(
        lambda signals: signals.far_from(signals.shaped("""[aA0")][.?!]["')]?$"""), 60),
        0.15,
        0.4,
    ),
    "no_function_words": LabellingFunction(
        lambda signals: signals.far_from(
            signals.shorter_than(4) & signals.shaped("a"), 15
        ),
        0.1,
        0.3,
    ),
}


def votes(
    signals: TextSignals, labellers: Mapping[str, LabellingFunction]
) -> np.ndarray:
    """Return the label matrix, with one row per text and one column per labelling function."""
    return np.stack(
        [labeller.votes(signals) for labeller in labellers.values()], axis=1
    )
