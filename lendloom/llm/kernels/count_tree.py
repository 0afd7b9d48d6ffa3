"""Similarity join over a bounded number of sets, using an R-tree of count vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import batched, groupby

import numpy as np
import pyarrow as pa

from lendloom.llm.kernels.arrays import kd_order, lengths_to_offsets, concat_ranges

FANOUT = 16
_FEWEST_GROUPS, _MOST_GROUPS = 16, 256
_LINKS_PER_BATCH = 10_000


def count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count each set's shingles per hash group. The group count grows with the mean set size."""
    sizes = [len(shingles) for shingles in sets]
    n_groups = min(
        max(1 << (sum(sizes) // len(sets)).bit_length(), _FEWEST_GROUPS), _MOST_GROUPS
    )
    counts = [
        np.bincount((shingles % n_groups).astype(np.intp), minlength=n_groups)
        for shingles in sets
    ]
    return np.array(counts, np.min_scalar_type(2 * max(sizes)))


class CountTree:
    """A packed R-tree. Each level stores its nodes' bounding boxes and minimum set sizes."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = kd_order(points, FANOUT)
        low = high = points[self._order]
        min_sizes = low.sum(axis=1, dtype=np.int64)
        self._levels = [(low, high, min_sizes)]
        while len(low) > FANOUT:
            node_starts = np.arange(0, len(low), FANOUT)
            low = np.minimum.reduceat(low, node_starts)
            high = np.maximum.reduceat(high, node_starts)
            min_sizes = np.minimum.reduceat(min_sizes, node_starts)
            self._levels.append((low, high, min_sizes))

    def search(
        self, point: np.ndarray, threshold: Fraction, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return indices of eligible sets that may meet the threshold, most promising first.

        Per group, the smaller count is an upper bound on the intersection of two sets, and the
        larger count is a lower bound on their union.
        """
        size = int(point.sum())
        nodes = np.zeros(1, np.intp)
        for low, high, min_sizes in reversed(self._levels):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(high)]
            if low is high:
                nodes = nodes[is_eligible[self._order[nodes]]]
            overlap = (
                np.minimum(high[nodes], point)
                .sum(axis=1, dtype=point.dtype)
                .astype(np.int64)
            )
            union = size + min_sizes[nodes] - overlap
            if low is not high:
                union = np.maximum(
                    union, np.maximum(low[nodes], point).sum(axis=1, dtype=np.int64)
                )
            is_candidate = (
                overlap * threshold.denominator >= union * threshold.numerator
            )
            nodes = nodes[is_candidate]
        return self._order[
            nodes[np.argsort(union[is_candidate] - overlap[is_candidate])]
        ]


class Tile:
    """The sets compared in one task, where each probe set is matched against all indexed sets."""

    def __init__(
        self, sets: Sequence[np.ndarray], is_indexed: np.ndarray, threshold: Fraction
    ):
        self._threshold = threshold
        self._points = count_vectors(sets)
        self._indexed = np.flatnonzero(is_indexed)
        self._tree = CountTree(self._points[self._indexed])
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._offsets = lengths_to_offsets(self._sizes)
        unique_shingles, self._codes = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._is_held = np.zeros(len(unique_shingles), bool)

    def candidates(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        hits = self._tree.search(
            self._points[probe], self._threshold, is_eligible[self._indexed]
        )
        return self._indexed[hits]

    def verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to the probe meets the threshold."""
        probe_codes = self._codes[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[candidates]
        self._is_held[probe_codes] = True
        is_shared = self._is_held[
            self._codes[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._is_held[probe_codes] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        union = len(probe_codes) + sizes - overlap
        return candidates[
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        ]


def join_tiles(
    threshold: Fraction, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield label pairs of similar sets. Input must be sorted by tile (the first three columns).

    Unless ``every_link`` is set, sets that are already connected are not compared, so a tile of
    near-duplicates produces fewer links than it has sets.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    tiles = (list(tile_rows) for _, tile_rows in groupby(rows, lambda row: row[:3]))
    links = (link for tile in tiles for link in _join_tile(tile, threshold, every_link))
    for chunk in batched(links, _LINKS_PER_BATCH):
        pairs = np.sort(np.array(chunk, np.int64), axis=1)
        yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})


def _join_tile(
    rows: list[tuple], threshold: Fraction, every_link: bool
) -> Iterator[tuple]:
    *_, is_probe, is_indexed, labels, packed_sets = zip(*rows, strict=True)
    if not any(is_indexed) or len(set(labels)) < 2:
        return
    tile = Tile(
        [np.frombuffer(buf, np.uint64) for buf in packed_sets],
        np.array(is_indexed),
        threshold,
    )
    components = np.array(labels)
    for probe in np.flatnonzero(is_probe):
        is_eligible = components != components[probe]
        if is_indexed[probe]:
            is_eligible[:probe] = False
        pending = tile.candidates(probe, is_eligible)
        chunk_size = 8
        while len(pending):
            for match in tile.verified(probe, pending[:chunk_size]):
                if components[match] != components[probe]:
                    yield labels[probe], labels[match]
                    if not every_link:
                        components[components == components[match]] = components[probe]
            pending = pending[chunk_size:]
            chunk_size = 4 * chunk_size
            pending = pending[components[pending] != components[probe]]
