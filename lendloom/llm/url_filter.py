"""URL filtering with explicit rules and a logistic regression fallback, using only Spark built-ins.

The features are hashed character n-grams of the host and path, so the model generalises from a
small labelled table to URLs that no rule covers. Spark aggregates the gradients, and inference is a
projection with the weights embedded as a literal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    when,
    xxhash64,
)

from lendloom.functions import sql
from lendloom.llm.columns import column, lower_ascii
from lendloom.llm.optimize import minimise
from lendloom.llm.spans import bind
from lendloom.runtime import checkpoint

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        url_col: str = "url",
        label_col: str = "is_blocked",
        n_buckets: int = 1 << 15,
        penalty: float = 0.03,
        max_rows: int = 100_000,
    ) -> UrlModel:
        """Fit with an L2 ``penalty`` on at most ``max_rows`` labelled URLs, sampled by hash.

        Rows with nulls are dropped and duplicates are kept. Empty input gives an allow-all model.
        """
        urls_df = labelled_df.select(
            column(url_col, "string").alias("url"),
            column(label_col, "int").alias("label"),
        )
        sample = urls_df.dropna().orderBy(xxhash64("url", "label")).limit(max_rows)
        ngrams = _ngram_buckets(*split_url(col("url")), n_buckets)
        train_df = checkpoint(sample.select(ngrams.alias("grams"), "label"))

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss = penalty * (weights @ weights) / 2
            gradient = penalty * weights
            for row in cls(tuple(weights))._loss_by_weight(train_df).collect():
                loss += row.loss
                gradient[row.position] += row.slope
            return loss, gradient

        fitted_weights = minimise(
            compute_loss_and_gradient,
            np.zeros(n_buckets + 1),
            max_steps=30,
            tolerance=1e-3,
        )
        return cls(tuple(fitted_weights.round(6).tolist()))

    def block_probability(self, host: Column, path: Column) -> Column:
        ngrams = _ngram_buckets(host, path, len(self.weights) - 1)
        return 1 / (1 + exp(-bind(ngrams, self._log_odds)))

    def _log_odds(self, ngrams: Column) -> Column:
        def sum_weights(weights: Column) -> Column:
            return aggregate(
                ngrams, lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )

        total = bind(expr(sql.constant(self.weights, "array<double>")), sum_weights)
        return total * _l2_scale(ngrams) + float(self.weights[-1])

    def _loss_by_weight(self, train_df: DataFrame) -> DataFrame:
        """Return the log-loss gradient per active weight. The intercept row also holds the loss."""
        logit = col("odds")
        label = col("label")
        ngrams = col("grams")
        intercept_idx = len(self.weights) - 1
        terms_df = train_df.withColumn("odds", self._log_odds(ngrams)).select(
            explode(array_append(ngrams, intercept_idx)).alias("position"),
            _l2_scale(ngrams).alias("scale"),
            logit,
            label,
        )
        is_intercept = col("position") == intercept_idx
        gradient = (1 / (1 + exp(-logit)) - label) * when(is_intercept, 1).otherwise(
            col("scale")
        )
        loss = greatest(logit, lit(0)) + log1p(exp(-F.abs(logit))) - label * logit
        return terms_df.groupBy("position").agg(
            F.sum(gradient).alias("slope"),
            F.sum(when(is_intercept, loss).otherwise(0)).alias("loss"),
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule applies; ties prefer the longer host, then ``block``. If no rule
    matches, ``rule`` is null and the URL is blocked when its probability exceeds 0.5. A URL that is
    null or lacks ``://`` has an empty host and path and is scored by the intercept alone. URLs are
    not truncated, duplicate rows are preserved, and empty input returns an empty result.
    """
    host, path = split_url(column(url_col, "string"))
    parsed_df = pages.select(
        column(id_col, "long").alias("page_id"), host.alias("host"), path.alias("path")
    )
    host, path = col("host"), col("path")
    rules_by_priority = sorted(
        rules, key=lambda r: (-len(r.name), -len(r.host), r.verdict != "block")
    )
    matches = [
        when(r.fits(host, path), lit([r.name, r.verdict])) for r in rules_by_priority
    ]
    scored_df = parsed_df.withColumns(
        {
            "fitting": coalesce(*matches, lit(None).cast("array<string>")),
            "block_probability": model.block_probability(host, path),
        }
    )
    return scored_df.selectExpr(
        *parsed_df.columns,
        "fitting[0] AS rule",
        "coalesce(fitting[1], IF(block_probability > 0.5, 'block', 'allow')) AS verdict",
        "block_probability",
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path without its query."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, g)
        for g in (1, 2)
    )
    return lower_ascii(host), path


def seed_urls(spark: SparkSession) -> DataFrame:
    """Load a small seed dataset that labels gambling, adult, fraud and advertising URLs as blocked.

    The URLs are synthetic and use reserved example domains.
    """
    raw_text = (
        files(__package__).joinpath("resources/starter_urls.txt").read_text("utf-8")
    )
    lines_df = spark.range(0, 1, 1, 1).select(
        explode(split(lit(raw_text.strip()), "\n"))
    )
    fields = split("col", " ")
    return lines_df.select(
        fields[1].alias("url"), (fields[0] == "block").alias("is_blocked")
    )


def _ngram_buckets(host: Column, path: Column, n_buckets: int) -> Column:
    """Return a URL's distinct n-gram hash buckets. Host and path n-grams use different salts."""

    def hash_ngrams(salt: str, text: Column) -> Column:
        ngrams = [
            regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))")) for n in _NGRAM_LENGTHS
        ]
        return transform(
            concat(*ngrams),
            lambda ngram: pmod(F.hash(lit(salt), ngram), lit(n_buckets)),
        )

    return array_union(hash_ngrams("host", host), hash_ngrams("path", lower(path)))


def _l2_scale(ngrams: Column) -> Column:
    """Return the L2 normalisation factor, so long URLs do not outweigh short ones."""
    return 1 / sqrt(greatest(size(ngrams), lit(1)))
