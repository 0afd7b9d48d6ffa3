"""Per-partition bin packing and lower bounds on the number of bins required."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa

from lendloom.llm.kernels.arrays import lengths_to_offsets, mix64

_STAIRCASES = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin, assigning pieces longest first to the fullest bin they fit in."""
    bins, n_bins = np.empty(len(lengths), np.int64), 0
    # Bit r of the mask is set while some bin has exactly r units of free space.
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[piece] = bin_id
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing.

    A dual feasible function transforms lengths so that pieces that fit in a bin still fit, so the
    transformed volume is also a bound. This tries the identity and the Fekete-Schepers staircase
    functions, each with every cutoff for rounding short pieces to zero and long ones to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    length = np.arange(capacity + 1)
    functions = [length]
    for k in _STAIRCASES:
        steps, remainder = np.divmod((k + 1) * length, capacity)
        functions.append(np.where(remainder == 0, k * length, capacity * steps))
    cutoffs = np.arange(capacity // 2 + 1)
    n_long = len(lengths) - np.cumsum(counts)[capacity - cutoffs]
    best_bound = min(len(lengths), 1)
    for function in functions:
        prefix_sums = lengths_to_offsets(counts * function)
        volume = prefix_sums[capacity - cutoffs + 1] - prefix_sums[cutoffs]
        best_bound = max(
            best_bound, int((n_long - (-volume // function[capacity])).max())
        )
    return best_bound


def pack_partition(capacity: int, pieces: pa.Table) -> pa.Table:
    pieces = _shuffle_deterministically(pieces)
    bins = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
    return _build_packing_table(pieces, bins, pieces["partition"][0].as_py(), capacity)


def exchange(capacity: int, pair: pa.Table) -> pa.Table:
    """Repack two partitions together, keeping the existing bins unless the bin count drops.

    The fuller half of the bins goes to the first partition, which can then often be proven optimal.
    Free space is concentrated in the second, where the next exchange can use it.
    """
    pair = _shuffle_deterministically(pair)
    lengths = pair["length"].to_numpy()
    partitions, side = np.unique(pair["partition"].to_numpy(), return_inverse=True)
    old_bins = _renumber_bins(2 * pair["bin"].to_numpy() + side)
    is_underfilled = np.bincount(old_bins, lengths)[old_bins] < capacity
    partial_repack = old_bins.copy()
    partial_repack[is_underfilled] = len(old_bins) + best_fit_decreasing(
        lengths[is_underfilled], capacity
    )
    bins = min(
        old_bins,
        _renumber_bins(partial_repack),
        best_fit_decreasing(lengths, capacity),
        key=np.max,
    )
    fill_rank = np.argsort(np.argsort(-np.bincount(bins, lengths), kind="stable"))
    side = fill_rank[bins] * len(partitions) // len(fill_rank)
    return pa.concat_tables(
        _build_packing_table(
            pair.filter(side == i), _renumber_bins(bins[side == i]), partition, capacity
        )
        for i, partition in enumerate(partitions)
    )


def _shuffle_deterministically(pieces: pa.Table) -> pa.Table:
    """Sort by row hash, which is stable on task retry and spreads adjacent equal-length pieces."""
    return pieces.take(np.argsort(mix64(pieces["row_no"].to_numpy().view(np.uint64))))


def _renumber_bins(bins: np.ndarray) -> np.ndarray:
    return np.unique(bins, return_inverse=True)[1]


def _build_packing_table(
    pieces: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    order = np.argsort(bins, kind="stable")
    bins, lengths = bins[order], lengths[order]
    starts = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "row_no": pieces["row_no"].take(order),
            "length": lengths,
            "partition": np.full(len(bins), partition),
            "bin": bins,
            "offset": starts - starts[np.searchsorted(bins, bins)],
            "lower_bound": np.full(len(bins), lower_bound(lengths, capacity)),
        }
    )
