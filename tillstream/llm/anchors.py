"""Split texts into segments around content-defined anchors so that duplicate windows can be grouped.

A *window* is a byte span of the minimum duplicate length. Its *anchor* is the n-gram within it that has the lowest
hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor at the same offset.
Consecutive windows usually share an anchor, and the bytes covered by such a run of windows form a *segment*.
"""

from functools import lru_cache

import numpy as np

from tillstream.llm.arrays import GOLDEN_GAMMA, enumerate_rows, mix64, run_offsets

# Positions are packed into a 64-bit word with part of a hash. This block size keeps the arrays in CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_BITS = 20
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)

MAX_WINDOW = 4096


def count_anchor_offsets(window: int) -> int:
    """Return the number of possible anchor start offsets within a window."""
    return max(1, window * 3 // 4)


@lru_cache(4)
def _rolling_hash_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(GOLDEN_GAMMA), -1, 1 << 64)
    return np.cumprod(np.full(size, GOLDEN_GAMMA)), np.cumprod(
        np.full(size, inverse, np.uint64)
    )


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window indices in a block where the anchor changes, with each anchor's position and hash."""
    num_offsets = count_anchor_offsets(window)
    ngram_size = window - num_offsets + 1
    powers, inverses = _rolling_hash_powers(_BLOCK_SIZE + window)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[: len(data)] * data, out=prefix_sums[1:])
    hashes = mix64(
        (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size])
        * inverses[: len(data) - ngram_size + 1]
    )
    rolling_min = (hashes << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < num_offsets:
        step = min(span, num_offsets - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    changes = run_offsets(rolling_min)[:-1]
    anchors = (rolling_min[changes] & _POSITION_MASK).view(np.int64)
    return changes, anchors, hashes[anchors].view(np.int64)


def segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Split a ragged array of texts into ordered segments. Every window belongs to exactly one segment.

    Returns each segment's text index, its start, end and anchor positions in ``data``, and the anchor's hash.
    """
    block_runs = [np.empty((3, 0), np.int64)]
    for block in range(0, len(data) - window + 1, _BLOCK_SIZE):
        changes, anchors, hashes = _find_anchor_changes(
            data[block : block + _BLOCK_SIZE + window - 1], window
        )
        block_runs.append(np.stack([block + changes, block + anchors, hashes]))
    runs = np.concatenate(block_runs, axis=1)
    changes, anchors, hashes = runs[:, run_offsets(runs[1])[:-1]]

    # Runs can cross text boundaries, so clip each run to the windows of every text it overlaps.
    first_window = offsets[:-1]
    last_window = offsets[1:] - window
    first_run, last_run = (
        np.searchsorted(changes, pos, side="right") - 1
        for pos in (first_window, last_window)
    )
    text_idx, segment_idx = enumerate_rows(
        np.where(last_window >= first_window, last_run - first_run + 1, 0)
    )
    run_idx = first_run[text_idx] + segment_idx
    starts = np.maximum(changes[run_idx], first_window[text_idx])
    ends = (
        np.minimum(
            np.append(changes, len(data))[run_idx + 1] - 1, last_window[text_idx]
        )
        + window
    )
    return text_idx, starts, ends, anchors[run_idx], hashes[run_idx]
