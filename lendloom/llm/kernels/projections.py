"""Approximate nearest neighbour search using a kd-tree over Gaussian random projections."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lendloom.llm.kernels.arrays import kd_order, list_array, run_starts

LEAF_SIZE = 128

# Maximum number of vector components to materialize in one search step.
_VALUES_PER_CHUNK = 1 << 20

# Relative tolerance, well above the floating-point error between projections of equal vectors.
_ROUNDING_TOLERANCE = 1e-20


@dataclass(frozen=True)
class Projection:
    """A random projection, identical in every task. Scales squared distances by a chi-square factor."""

    dimensions: int
    seed: int

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        rng = np.random.RandomState(self.seed)
        return vectors @ rng.standard_normal((vectors.shape[1], self.dimensions))


@dataclass(frozen=True)
class Regions:
    """The top kd-tree splits, in breadth-first order, which partition the space into regions."""

    project: Projection
    axes: Sequence[int]
    cuts: Sequence[float]

    @classmethod
    def fit(cls, project: Projection, points: np.ndarray, depth: int) -> Regions:
        """Recursively split sample points at the median of their highest-variance axis."""
        axes, cuts, cells = [], [], [points]
        for node in range(2**depth - 1):
            node_points = (
                cells[node] if len(cells[node]) else np.zeros((1, project.dimensions))
            )
            axes.append(int(node_points.var(axis=0).argmax()))
            cuts.append(float(np.median(node_points[:, axes[-1]])))
            is_above = node_points[:, axes[-1]] > cuts[-1]
            cells[node] = None
            cells += [node_points[~is_above], node_points[is_above]]
        return cls(project, axes, cuts)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add a ``region`` column identifying the region that contains each vector."""
        axes = np.array(self.axes, np.int64)
        cuts = np.array(self.cuts)
        for batch, points in _project_batches(self.project, batches):
            node = np.zeros(len(batch), np.int64)
            for _ in range(len(axes).bit_length()):
                node = (
                    2 * node
                    + 1
                    + (points[np.arange(len(batch)), axes[node]] > cuts[node])
                )
            yield batch.append_column("region", pa.array(node - len(axes)))

    def visit(
        self, reach: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Replicate each query to every ``region`` within the search radius for its ``bound``."""
        low, high = self._boxes()
        chunk_size = max(_VALUES_PER_CHUNK // low.size, 1)
        for batch, points in _project_batches(self.project, batches):
            sq_radius = reach * batch[
                "bound"
            ].to_numpy() ** 2 + _ROUNDING_TOLERANCE * _squared_norms(points)
            for start in range(0, len(batch), chunk_size):
                chunk = slice(start, start + chunk_size)
                query_idx, region = np.nonzero(
                    _squared_box_distances(points[chunk], low, high)
                    <= sq_radius[chunk, None]
                )
                yield batch[chunk].take(query_idx).append_column(
                    "region", pa.array(region)
                )

    def _boxes(self) -> np.ndarray:
        boxes = np.full((2, 2 * len(self.axes) + 1, self.project.dimensions), np.inf)
        boxes[0] *= -1
        for node, (axis, cut) in enumerate(zip(self.axes, self.cuts, strict=True)):
            left, right = 2 * node + 1, 2 * node + 2
            boxes[:, left] = boxes[:, right] = boxes[:, node]
            boxes[1, left, axis] = boxes[0, right, axis] = cut
        return boxes[:, len(self.axes) :]


def projected(
    project: Projection, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's ID and projected ``point``."""
    for batch, points in _project_batches(project, batches):
        yield pa.record_batch({"vec_id": batch["vec_id"], "point": list(points)})


def build_leaves(project: Projection, shard: pa.Table) -> pa.Table:
    """Return one row per leaf of the shard's kd-tree: its bounding box, IDs, points and vectors."""
    ids, vectors = _deduplicate_vectors(shard, project)
    points = project(vectors)
    order = kd_order(points, LEAF_SIZE)
    ids = ids[order]
    vectors = vectors[order]
    points = points[order]
    starts = np.arange(0, len(ids), LEAF_SIZE)
    leaf_offsets = np.append(starts, len(ids))
    box_offsets = np.arange(len(starts) + 1) * project.dimensions
    return pa.table(
        {
            "width": shard["width"][: len(starts)],
            "region": shard["region"][: len(starts)],
            "shard": shard["shard"][: len(starts)],
            "leaf": starts // LEAF_SIZE,
            "low": list_array(np.minimum.reduceat(points, starts).ravel(), box_offsets),
            "high": list_array(
                np.maximum.reduceat(points, starts).ravel(), box_offsets
            ),
            "ids": list_array(ids, leaf_offsets),
            "points": list_array(points.ravel(), leaf_offsets * project.dimensions),
            "vectors": list_array(vectors.ravel(), leaf_offsets * vectors.shape[1]),
        }
    )


class Leaves:
    """A shard's leaves as NumPy arrays. The last leaf is padded with points at infinity."""

    def __init__(self, leaves: pa.Table) -> None:
        leaves = leaves.sort_by("leaf")
        ids = _flatten_to_numpy(leaves["ids"])

        def reshape_by_leaf(values: np.ndarray, fill_value: float) -> np.ndarray:
            rows = values.reshape(len(ids), -1)
            padded = np.pad(
                rows, [(0, -len(ids) % LEAF_SIZE), (0, 0)], constant_values=fill_value
            )
            return padded.reshape(len(leaves), LEAF_SIZE, -1)

        self.low, self.high = (
            _flatten_to_numpy(leaves[c]).reshape(len(leaves), -1)
            for c in ("low", "high")
        )
        self.ids = reshape_by_leaf(ids, 0)[:, :, 0]
        self.points = reshape_by_leaf(_flatten_to_numpy(leaves["points"]), np.inf)
        self.vectors = reshape_by_leaf(_flatten_to_numpy(leaves["vectors"]), 0)

    def search(
        self,
        query_ids: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
        bounds: np.ndarray,
        k: int,
        reach: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and distances of the ``k`` nearest neighbours found for each query.

        Each query scans leaves in order of projected distance. It computes exact distances for
        points whose squared projected distance is within ``reach`` times its current k-th best
        squared distance, and stops at the first leaf outside that radius. ``bounds`` holds the k-th
        distances from other searches. If fewer than ``k`` are found, the rest are infinite.
        """
        leaf_sq_dists = _squared_box_distances(points, self.low, self.high)
        tolerance = _ROUNDING_TOLERANCE * _squared_norms(vectors)
        best_ids = np.zeros((len(points), k), np.int64)
        best_dists = np.full((len(points), k), np.inf)
        active = np.arange(len(points))
        for next_leaf in np.argsort(leaf_sq_dists, axis=1, kind="stable").T:
            sq_radius = reach * np.minimum(best_dists[:, -1], bounds) ** 2 + tolerance
            active = active[
                leaf_sq_dists[active, next_leaf[active]] <= sq_radius[active]
            ]
            if not len(active):
                break
            leaf = next_leaf[active]
            point_sq_dists = _squared_norms(self.points[leaf] - points[active, None])
            in_radius = (point_sq_dists <= sq_radius[active, None]) & np.isfinite(
                point_sq_dists
            )
            query_idx, slot = np.nonzero(
                in_radius & (self.ids[leaf] != query_ids[active, None])
            )
            exact_dists = np.full(point_sq_dists.shape, np.inf)
            exact_dists[query_idx, slot] = _squared_norms(
                self.vectors[leaf[query_idx], slot] - vectors[active[query_idx]]
            )
            exact_dists = np.sqrt(exact_dists)
            improves = exact_dists.min(axis=1) <= best_dists[active, -1]
            to_update = active[improves]
            ids = np.hstack([best_ids[to_update], self.ids[leaf[improves]]])
            distances = np.hstack([best_dists[to_update], exact_dists[improves]])
            top_k = np.lexsort((ids, distances))[:, :k]
            best_ids[to_update] = np.take_along_axis(ids, top_k, axis=1)
            best_dists[to_update] = np.take_along_axis(distances, top_k, axis=1)
        return best_ids, best_dists


def search_shard(
    project: Projection, k: int, reach: float, shard: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's nearest neighbours in one shard, limited to those within its ``bound``."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(queries):
        leaves = Leaves(shard)
        width = max(leaves.vectors.shape[2], project.dimensions)
        chunk_size = max(_VALUES_PER_CHUNK // (LEAF_SIZE * width), 1)
        for start in range(0, len(queries), chunk_size):
            chunk = queries[start : start + chunk_size]
            query_ids = chunk["vec_id"].to_numpy()
            bounds = chunk["bound"].to_numpy()
            vectors = _flatten_to_numpy(chunk["vector"]).reshape(len(chunk), -1)
            ids, distances = leaves.search(
                query_ids, vectors, project(vectors), bounds, k, reach
            )
            query_idx, rank = np.nonzero(
                np.isfinite(distances) & (distances <= bounds[:, None])
            )
            results.append(
                (query_ids[query_idx], ids[query_idx, rank], distances[query_idx, rank])
            )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "distance"])


def _deduplicate_vectors(
    table: pa.Table, project: Projection
) -> tuple[np.ndarray, np.ndarray]:
    """Keep one vector per ID. Selection and output order are independent of input row order."""
    ids = table["vec_id"].to_numpy()
    vectors = _flatten_to_numpy(table["vector"]).reshape(len(table), -1)
    order = np.lexsort((project(vectors)[:, 0], ids))
    order = order[run_starts(ids[order])]
    return ids[order], vectors[order]


def _project_batches(
    project: Projection, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split each batch by vector width and yield each group of rows with its projections."""
    for batch in batches:
        widths = batch["width"].to_numpy()
        for width in np.unique(widths):
            rows = batch.filter(widths == width)
            yield rows, project(rows["vector"].flatten().to_numpy().reshape(-1, width))


def _squared_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    return _squared_norms(
        np.maximum(np.maximum(low - points[:, None], points[:, None] - high), 0)
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
