"""Vectorised batch scoring for tree ensembles."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Categorical codes for null, an unseen level and the first known level, respectively.
UNKNOWN_LEVEL, OTHER_LEVEL, FIRST_LEVEL = range(3)


class EncodedNode(NamedTuple):
    """A tree node: a numeric split, a categorical split on level codes, or a leaf ``value``."""

    value: float = 0.0
    slot: int | None = None
    threshold: float | None = None
    code_goes_left: np.ndarray | None = None
    left: int = 0
    right: int = 0


def to_column_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per feature slot. Nulls become NaN."""
    flat_values = rows.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(flat_values.reshape(len(rows), -1).T)


def level_codes(rows: pa.ListArray, levels: Sequence[pa.Array]) -> list[np.ndarray]:
    """Encode each feature slot of equal-length string lists using that slot's ``levels``."""
    flat_values, codes = rows.flatten(), []
    for slot, known_levels in enumerate(levels):
        values = flat_values.take(np.arange(slot, len(flat_values), len(levels)))
        encoded = pc.add(pc.index_in(values, known_levels), FIRST_LEVEL).fill_null(
            OTHER_LEVEL
        )
        codes.append(pc.if_else(values.is_null(), UNKNOWN_LEVEL, encoded).to_numpy())
    return codes


def sum_leaf_values(
    trees: Iterable[Sequence[EncodedNode]],
    levels: Sequence[pa.Array],
    numeric: pa.ListArray,
    categorical: pa.ListArray,
) -> np.ndarray:
    """Sum each row's leaf values across all trees. A node evaluates only the rows routed to it."""
    columns = to_column_matrix(numeric)
    codes = level_codes(categorical, levels)
    total = np.zeros(len(numeric))
    for nodes in trees:
        stack = [(nodes[0], np.arange(len(total)))]
        while stack:
            node, row_indices = stack.pop()
            if node.slot is None:
                total[row_indices] += node.value
                continue
            if node.threshold is None:
                goes_left = node.code_goes_left[codes[node.slot][row_indices]]
            else:
                goes_left = columns[node.slot][row_indices] <= node.threshold
            stack.append((nodes[node.left], row_indices.compress(goes_left)))
            stack.append((nodes[node.right], row_indices.compress(~goes_left)))
    return total
