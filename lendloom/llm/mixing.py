"""Resample sources to target weights using histogram-based hash thresholds.

Every document has a deterministic hash. Each source is repeated for as many full epochs as fit its
target, and documents with a hash below a threshold get one extra copy. The threshold comes from a
histogram of sizes by source and hash bucket, refining only the bucket that exhausts the budget.
Documents are never sorted, and even under heavy skew a source has at most 4,096 buckets.

Samples are nested: the sample for a smaller budget is a subset of the sample for a larger one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    substr,
    when,
    xxhash64,
)

from lendloom.llm.columns import wrap_rows_in_struct, column
from lendloom.operators.distribution import Distribution
from lendloom.runtime import checkpoint, join_lookup, materialize

_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def round_robin_weights(
    documents: DataFrame, weights: tuple[float, ...], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select(
        _encode_source_key(column(source_col, "string")).alias("key")
    ).distinct()
    ranked = Distribution(sources.withColumn("n", lit(1)), [], "key").running_totals(
        "n"
    )
    weight_idx = ((col("n_through") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_idx]
    return ranked.select(
        _decode_source_key(col("key")).alias("source"), weight.alias("weight")
    )


@dataclass(frozen=True)
class Mix:
    """A fitted sampling plan that sets each document's copy count. See ``SourceMixer.fit``."""

    mixer: SourceMixer
    sized: DataFrame
    plan: DataFrame

    def allocation(self) -> DataFrame:
        """Return each input row's size, source size and target, copy count and sampled size."""
        return join_lookup(self.sized, self.plan, "key").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_copies() * col("size")).alias("taken"),
            _decode_source_key(col("key")).alias("source"),
            _copies().alias("copies"),
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Build the mixed corpus by repeating each fitted document according to its copy count."""
        rows = join_lookup(
            wrap_rows_in_struct(documents, **self.mixer.placing()), self.plan, "key"
        )
        copies = array_repeat(lit(True), _copies().cast("int"))
        return rows.select("row", explode(copies)).select("row.*")


@dataclass(frozen=True)
class SourceMixer:
    """Allocates a budget across sources by weight, capping each source at ``max_epochs``."""

    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"

    def fit(
        self,
        documents: DataFrame,
        size: Column,
        weights: DataFrame,
        budget: int | None = None,
    ) -> Mix:
        """Compute per-source thresholds. ``weights`` has the columns ``source`` and ``weight``.

        The budget defaults to the total document size. A capped source's shortfall is redistributed
        to the others by weight. Documents are never split, so a source misses its target by at
        most half the size of the document at its threshold.

        Null is treated as its own source. Sources without a positive weight are excluded, and null
        sizes count as 0. Rows that share an id, including null, all count and are sampled together.
        Empty input returns an empty mix. The result is independent of row order.
        """
        sampling_cols = [expr.alias(name) for name, expr in self.placing().items()]
        doc_sizes = documents.select(
            column(self.id_col, "long").alias("doc_id"),
            coalesce(size.cast("long"), lit(0)).alias("size"),
            *sampling_cols,
        )
        doc_sizes = materialize(doc_sizes, "document-sizes")
        source_weights = weights.groupBy(
            _encode_source_key(col("source").cast("string")).alias("key")
        ).agg(F.max(col("weight").cast("double")).alias("weight"))
        sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = sources.join(source_weights, "key", "left").withColumn(
            "weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))
        )
        target_size = F.round("target").cast("long")
        targets = self._targets(checkpoint(sources), budget).withColumns(
            {
                "epochs": call_function(
                    "div", target_size, greatest("source_size", lit(1))
                ),
                "rest": target_size % greatest("source_size", lit(1)),
            }
        )
        plan = targets.join(_sampling_thresholds(doc_sizes, targets), "key", "left")
        return Mix(
            self,
            doc_sizes,
            plan.select("key", "source_size", "target", "epochs", "threshold"),
        )

    def placing(self) -> dict[str, Column]:
        """Return expressions for a document's non-null source key and its sampling hash."""
        doc_hash = xxhash64(lit(self.seed), column(self.id_col, "long"))
        return {
            "key": _encode_source_key(column(self.source_col, "string")),
            "hash": shiftrightunsigned(doc_hash, 64 - _HASH_BITS),
        }

    def _targets(self, sources: DataFrame, budget: int | None) -> DataFrame:
        """Compute target sizes by water-filling, until no additional source reaches its cap."""
        cap = self.max_epochs * col("source_size")
        weight = col("weight")
        size_per_weight, n_capped = 0.0, -1
        while True:
            is_capped = (weight > 0) & (size_per_weight * weight >= cap)
            stats = sources.agg(
                count_if(is_capped).alias("n_full"),
                F.sum("source_size").alias("size"),
                F.sum(when(is_capped, cap).otherwise(0)).alias("supplied"),
                F.sum(when(~is_capped, weight)).alias("open_weight"),
            ).first()
            if stats.n_full <= n_capped or not stats.open_weight:
                return sources.withColumn(
                    "target", least(size_per_weight * weight, cap)
                )
            total = stats.size if budget is None else budget
            size_per_weight = (total - stats.supplied) / stats.open_weight
            n_capped = stats.n_full


def _sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold per source that brings the sampled size closest to ``rest``."""
    pending = targets.filter("rest > 0").select("key", "rest", lit(0).alias("bucket"))
    resolved = []
    for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
        parent_bucket = shiftright("hash", shift + _BUCKET_BITS)
        docs = join_lookup(
            doc_sizes.withColumn("bucket", parent_bucket), pending, "key", "bucket"
        )
        histogram = (
            docs.filter(col("rest").isNotNull())
            .groupBy("key", "rest", shiftright("hash", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("size"),
                F.min("hash").alias("low"),
                F.max("hash").alias("high"),
            )
        )
        prior_size = F.sum("size").over(
            Window.partitionBy("key").orderBy("bucket")
        ) - col("size")
        boundary = checkpoint(
            histogram.withColumn("rest", col("rest") - prior_size).filter(
                "rest BETWEEN 1 AND size"
            )
        )
        threshold = "low + IF(2 * rest >= size, 1, 0) AS threshold"
        resolved.append(boundary.filter("low = high").selectExpr("key", threshold))
        pending = boundary.filter("low < high").select("key", "rest", "bucket")
        if not pending.count():
            break
    return reduce(DataFrame.union, resolved)


def _copies() -> Column:
    return col("epochs") + when(col("hash") < col("threshold"), 1).otherwise(0)


def _encode_source_key(source: Column) -> Column:
    """Encode a source as a non-null join key that preserves sort order, with nulls last."""
    return coalesce(concat(lit("0"), source), lit("1"))


def _decode_source_key(key: Column) -> Column:
    return when(key != "1", substr(key, lit(2)))
