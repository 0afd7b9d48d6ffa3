"""Credit scorecard: a logistic model over binned weight of evidence (WoE) features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from lendloom.config import MISSING, RARE
from lendloom.functions import sql
from lendloom.functions.scoring import POINTS_SCALE, PointsScale, logistic
from lendloom.operators.features import CATEGORICAL

MAX_REASONS = 4

_REASON_TYPE = "struct<feature: string, bin_label: string, points_lost: double>"


class Bin(NamedTuple):
    """A numeric range ``low < value <= high``, or a labelled level if both bounds are None."""

    label: str
    low: float | None
    high: float | None
    weight: float

    @property
    def is_range(self) -> bool:
        return self.low is not None or self.high is not None

    def in_words(self) -> Bin:
        """Return the bin with a human-readable label, using interval notation for ranges."""
        low = -math.inf if self.low is None else self.low
        high = math.inf if self.high is None else self.high
        return (
            self._replace(label=f"({low:.10g}, {high:.10g}]") if self.is_range else self
        )


@dataclass(frozen=True)
class Characteristic:
    """A binned scorecard feature. Range bins, if any, cover all numbers without overlap."""

    feature: str
    kind: str
    bins: tuple[Bin, ...]
    coefficient: float = 0.0

    def lookup(self, bin_values: Sequence[Any], default: Any = None) -> str:
        """Build SQL that maps a row's bin to the corresponding entry of ``bin_values``."""
        column = sql.name(self.feature)
        entries = list(zip(self.bins, bin_values, strict=True))
        by_label = {bin_.label: entry for bin_, entry in entries if not bin_.is_range}
        if self.kind == CATEGORICAL:
            labels = sql.constant(list(by_label), "array<string>")
            choices = sql.literals([by_label.get(RARE, default), *by_label.values()])
            position = f"array_position({labels}, coalesce({column}, '{MISSING}'))"
            return f"array({choices})[int({position})]"
        ranges = sorted(
            (math.inf if bin_.high is None else bin_.high, sql.literal(entry))
            for bin_, entry in entries
            if bin_.is_range
        )
        cases = " ".join(
            f"WHEN {column} <= {sql.literal(high)} THEN {result}"
            for high, result in ranges
        )
        if_null = sql.literal(by_label.get(MISSING, default))
        return f"CASE WHEN {column} IS NULL THEN {if_null} {cases} ELSE {sql.literal(default)} END"

    def weight(self) -> str:
        """Build SQL for a row's WoE, defaulting to 0 when no bin matches."""
        return self.lookup([bin_.weight for bin_ in self.bins], 0.0)


@dataclass(frozen=True)
class Scorecard:
    """A scorecard whose characteristics are ordered by descending predictive strength.

    Scoring uses native column expressions, with no joins or Python UDFs.
    """

    characteristics: tuple[Characteristic, ...]
    intercept: float = 0.0
    scale: PointsScale = POINTS_SCALE

    def in_words(self) -> Scorecard:
        """Return a copy with human-readable bin labels for adverse action notices."""
        items = (
            replace(c, bins=tuple(map(Bin.in_words, c.bins)))
            for c in self.characteristics
        )
        return replace(self, characteristics=tuple(items))

    def bin_points(self, item: Characteristic) -> dict[Bin, float]:
        """Return the score points for each bin of a characteristic."""
        return {
            bin_: self.scale.worth(item.coefficient * bin_.weight) for bin_ in item.bins
        }

    def weights(self) -> Column:
        """Return an array column with one WoE value per characteristic."""
        return expr(
            sql.large_array([item.weight() for item in self.characteristics], "double")
        )

    def probability(self) -> Column:
        """Return each row's probability of default."""
        return self._probability([item.weight() for item in self.characteristics])

    def probability_from_weights(self, woe_col: str) -> Column:
        """Return the probability of default from an array column of WoE values."""
        return self._probability(
            [f"{woe_col}[{i}]" for i in range(len(self.characteristics))]
        )

    def _probability(self, woe_exprs: Sequence[str]) -> Column:
        pairs = zip(self.characteristics, woe_exprs, strict=True)
        terms = [f"{sql.literal(item.coefficient)} * {woe}" for item, woe in pairs]
        return logistic(expr(sql.large_sum(self.intercept, terms)))

    def encode(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per input row and characteristic, with its ``bin_label`` and ``woe``."""
        entries, positions = [], []
        for item in self.characteristics:
            # Unmatched values get WoE 0 and the label RARE (categorical) or MISSING (numeric).
            bins = [
                *item.bins,
                Bin(RARE if item.kind == CATEGORICAL else MISSING, None, None, 0.0),
            ]
            *bin_indices, fallback_index = range(len(entries), len(entries) + len(bins))
            positions.append(item.lookup(bin_indices, fallback_index))
            entries += [
                {"feature": item.feature, "bin_label": b.label, "woe": b.weight}
                for b in bins
            ]
        table = sql.constant(
            entries, "array<struct<feature string, bin_label string, woe double>>"
        )
        return (
            df.selectExpr(*keep, f"{sql.large_array(positions, 'int')} AS positions")
            .selectExpr(*keep, "explode_outer(positions) AS position")
            .filter("position IS NOT NULL")
            .selectExpr(*keep, f"{table}[position] AS entry")
            .select(*keep, "entry.*")
        )

    def reasons(self, limit: int = MAX_REASONS) -> Column:
        """Return a row's top reason codes, ranked by points lost against each feature's best bin.

        Points lost are constant per bin, so all bins are ranked once on the driver and each row
        only sorts the ranks of the bins it matches.
        """
        losses = []
        for item in self.characteristics:
            points = self.bin_points(item)
            max_points = max(points.values(), default=0.0)
            losses += [
                (round(max_points - score, 2), item, bin_)
                for bin_, score in points.items()
            ]
        sorted_losses = sorted(
            (loss for loss in losses if loss[0] > 0), key=lambda loss: -loss[0]
        )
        bin_ranks = {
            (item.feature, bin_): i for i, (_, item, bin_) in enumerate(sorted_losses)
        }
        reasons = [
            {
                "feature": item.feature,
                "bin_label": bin_.label,
                "points_lost": points_lost,
            }
            for points_lost, item, bin_ in sorted_losses
        ]
        row_ranks = ", ".join(
            item.lookup(
                [bin_ranks.get((item.feature, bin_), -1) for bin_ in item.bins], -1
            )
            for item in self.characteristics
        )
        sorted_ranks = (
            f"sort_array(array_remove(CAST(array({row_ranks}) AS array<int>), -1))"
        )
        table = sql.constant(reasons, f"array<{_REASON_TYPE}>")
        return expr(f"transform(slice({sorted_ranks}, 1, {limit}), at -> {table}[at])")


def probability_by_key(key_col: str, scorecards: Mapping[Any, Scorecard]) -> Column:
    """Return the default probability from the scorecard matching ``key_col``, or null if none."""
    cases = [
        when(col(key_col).eqNullSafe(key), card.probability())
        for key, card in scorecards.items()
    ]
    return coalesce(*cases, lit(None).cast("double"))
