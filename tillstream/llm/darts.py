"""DartMinHash (Christiani, 2020): efficient weighted MinHash signatures for sparse sets.

Each element has a quarter plane, with weight on one axis and rank on the other. The plane is divided into unit
regions, and a region's hash generates a Poisson-distributed number of darts, identical for every set. A dart hits
a set if it falls below the weight of the corresponding element. Each dart maps to one signature coordinate, which
keeps the hit with the lowest rank. The probability that two sets match in a coordinate then equals their weighted
Jaccard similarity.

Only low ranks matter, so a set of n elements needs about n + k log k darts for k coordinates instead of n * k hashes.
"""

import math
from itertools import pairwise

import numpy as np

from tillstream.llm.arrays import (
    GOLDEN_GAMMA,
    derive_hashes,
    enumerate_rows,
    mix64,
    sizes_to_offsets,
    run_offsets,
    uniform,
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(darts) for darts in range(18)])
# A region has more than n darts if its hash exceeds the n-th threshold.
_POISSON_THRESHOLDS = [
    min((int(prob * 2**53) + 1) << 11, 2**64) - 1 for prob in _POISSON_CDF
]
# A region's n-th dart is derived by adding the n-th step to its hash and mixing the result.
_DART_STEPS = np.arange(1, len(_POISSON_THRESHOLDS) + 1, dtype=np.uint64) * GOLDEN_GAMMA
# Sized so that the arrays for one batch fit in CPU cache.
_REGION_BATCH_SIZE = 1 << 15


def compute_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return one signature row of ``num_hashes`` hashes for each weighted set.

    Set ``set_ids[i]`` contains the hash ``elements[i]`` with positive weight ``weights[i]``. Sets are numbered
    from 0 and must not be empty. Weights should be on the scale of counts, since regions are one unit wide.
    """
    totals = np.bincount(set_ids, weights)
    signatures = np.zeros(len(totals) * num_hashes, np.uint64)
    min_ranks = np.full(len(totals) * num_hashes, np.inf)
    set_ids, columns, widths = _build_region_columns(set_ids, elements, weights)

    # Sets with an unfilled coordinate resume from their next row of regions, so no dart is generated twice.
    rows_done = np.zeros(len(totals), np.int64)
    expected_darts = num_hashes * math.log(num_hashes)
    while len(set_ids):
        new_rows = np.maximum(np.ceil(expected_darts / totals), 1).astype(np.int64)
        offsets = sizes_to_offsets(new_rows.take(set_ids))
        for start, end in pairwise(run_offsets(offsets[:-1] // _REGION_BATCH_SIZE)):
            sets = set_ids[start:end]
            batch_offsets = offsets[start : end + 1]
            hit, darts, ranks = _generate_darts(
                columns[start:end],
                widths[start:end],
                rows_done.take(sets),
                batch_offsets,
            )
            slots = (sets * num_hashes).take(hit) + (
                (darts & 0xFFFFFFFF) * num_hashes >> 32
            ).view(np.int64)
            np.minimum.at(min_ranks, slots, ranks)
            min_idx = np.flatnonzero(ranks == min_ranks.take(slots))
            signatures[slots.take(min_idx)] = darts.take(min_idx)
        is_incomplete = (
            np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1).take(set_ids)
        )
        set_ids = set_ids[is_incomplete]
        columns = columns[is_incomplete]
        widths = widths[is_incomplete]
        rows_done = rows_done + new_rows
        expected_darts = num_hashes
    return signatures.reshape(-1, num_hashes)


def _build_region_columns(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set id, hash and remaining weight of each region column. Most elements have only one column."""
    multi_column_idx = np.flatnonzero(weights > 1)
    elem_idx, col_idx = enumerate_rows(
        np.ceil(weights[multi_column_idx]).astype(np.int64) - 1
    )
    elem_idx = multi_column_idx[elem_idx]
    col_idx = col_idx + 1
    extra_columns = (
        set_ids[elem_idx],
        derive_hashes(elements[elem_idx], col_idx),
        weights[elem_idx] - col_idx,
    )
    return tuple(
        map(
            np.concatenate,
            zip((set_ids, derive_hashes(elements, 0), weights), extra_columns),
        )
    )


def _generate_darts(
    columns: np.ndarray, widths: np.ndarray, first_rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the column index, hash and rank of each dart that falls within its column's width.

    ``offsets`` determines how many rows of regions are generated for each column.
    """
    col_idx = np.repeat(np.arange(len(columns)), np.diff(offsets))
    row_idx = np.arange(offsets[0], offsets[-1]) + (first_rows - offsets[:-1]).take(
        col_idx
    )
    region_hashes = derive_hashes(columns.take(col_idx), row_idx)

    regions_by_step, seeds = [], []
    for step, threshold in zip(_DART_STEPS, _POISSON_THRESHOLDS):
        active_idx = np.flatnonzero(region_hashes > threshold)
        region_hashes = region_hashes.take(active_idx)
        regions_by_step.append(
            regions_by_step[-1].take(active_idx) if regions_by_step else active_idx
        )
        seeds.append(region_hashes + step)
        if not len(region_hashes):
            break
    region_idx = np.concatenate(regions_by_step)
    darts = mix64(np.concatenate(seeds))
    if widths.min() < 1:
        is_hit = uniform(derive_hashes(darts, 0)) < widths[col_idx[region_idx]]
        region_idx = region_idx[is_hit]
        darts = darts[is_hit]
    return col_idx.take(region_idx), darts, row_idx.take(region_idx) + uniform(darts)
