"""Additive decision tree ensemble, scored with SQL expressions or an Arrow UDF."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from lendloom.functions import sql
from lendloom.functions.scoring import logistic
from lendloom.kernels.trees import (
    FIRST_LEVEL,
    UNKNOWN_LEVEL,
    EncodedNode,
    sum_leaf_values,
)

# Limits on total nodes and referenced category levels for compiling trees to SQL. Above either
# limit, compilation would take longer than scoring Arrow batches.
MAX_COMPILED_NODES = 1_500
MAX_COMPILED_LEVELS = 10_000


class Node(NamedTuple):
    """A leaf, or a numeric or categorical split with a default direction for missing values."""

    feature: str | None = None
    threshold: float | None = None
    left_levels: Sequence[str] | None = None
    missing_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble whose log-odds of default are ``base`` plus one leaf value per tree.

    Node 0 is the root of each tree.
    """

    base: float
    trees: tuple[tuple[Node, ...], ...]

    def probability(self, max_compiled_nodes: int = MAX_COMPILED_NODES) -> Column:
        """Return each row's probability of default."""
        n_levels = [
            len(node.left_levels or ()) for node in chain.from_iterable(self.trees)
        ]
        if len(n_levels) <= max_compiled_nodes and sum(n_levels) <= MAX_COMPILED_LEVELS:
            terms = [_subtree_sql(nodes, 0) for nodes in self.trees]
            return logistic(expr(sql.large_sum(self.base, terms)))
        return logistic(self._batched_log_odds())

    def _batched_log_odds(self) -> Column:
        """Compute log-odds in an Arrow UDF, encoding inputs so nulls need no special handling."""
        codes: dict[str, dict[str, int]] = defaultdict(dict)
        for node in chain.from_iterable(self.trees):
            if node.left_levels is not None:
                level_codes = codes[node.feature]
                for level in node.left_levels:
                    level_codes.setdefault(level, FIRST_LEVEL + len(level_codes))
        numeric_slots: dict[str, int] = {}

        def encode_node(node: Node) -> EncodedNode:
            if node.feature is None:
                return EncodedNode(node.leaf_value)
            split = EncodedNode(left=node.left_node, right=node.right_node)
            if node.threshold is not None:
                fill_value = sql.literal(-np.inf if node.missing_left else np.inf)
                numeric_expr = f"coalesce({sql.name(node.feature)}, {fill_value})"
                slot = numeric_slots.setdefault(numeric_expr, len(numeric_slots))
                return split._replace(slot=slot, threshold=node.threshold)
            level_codes = codes[node.feature]
            left_mask = np.zeros(FIRST_LEVEL + len(level_codes), bool)
            left_mask[[level_codes[level] for level in node.left_levels]] = True
            left_mask[UNKNOWN_LEVEL] = node.missing_left
            return split._replace(
                slot=list(codes).index(node.feature), code_goes_left=left_mask
            )

        trees = [[encode_node(node) for node in nodes] for nodes in self.trees]
        levels = [
            pa.array(list(level_codes), pa.string()) for level_codes in codes.values()
        ]

        @arrow_udf("double")
        def score_batch(
            numeric_values: pa.Array, categorical_values: pa.Array
        ) -> pa.Array:
            return pa.array(
                sum_leaf_values(trees, levels, numeric_values, categorical_values)
            )

        inputs = sql.large_array(numeric_slots, "double"), sql.large_array(
            map(sql.name, codes), "string"
        )
        return self.base + score_batch(*map(expr, inputs))


def _subtree_sql(nodes: Sequence[Node], node_index: int) -> str:
    node = nodes[node_index]
    if node.feature is None:
        return sql.literal(node.leaf_value)
    column = sql.name(node.feature)
    if node.threshold is not None:
        goes_left = f"{column} <= {sql.literal(node.threshold)}"
    elif node.left_levels:
        goes_left = f"{column} IN ({sql.literals(node.left_levels)})"
    else:
        goes_left = f"IF({column} IS NULL, NULL, false)"
    left = _subtree_sql(nodes, node.left_node)
    right = _subtree_sql(nodes, node.right_node)
    # A null condition takes the else branch, so the subtree for missing values must go there.
    if node.missing_left:
        return f"IF(NOT ({goes_left}), {right}, {left})"
    return f"IF({goes_left}, {left}, {right})"
