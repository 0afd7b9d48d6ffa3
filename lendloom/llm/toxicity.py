"""Toxicity classification with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic
score from its word and stem features (cues), and the scores are combined with noisy-OR. Labels are
per document, but sentence scores locate the toxic text, and one toxic sentence is not diluted by
many clean ones.

Weights are sparse and non-negative, so one word cannot offset another. With document labels alone,
a toxic word that always co-occurs with others would get zero weight and its sentences would not be
flagged. A second fit therefore adds a synthetic single-cue example for each strong cue, meaning one
that is significantly associated with toxic documents.
"""

from __future__ import annotations

import itertools
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    bool_or,
    broadcast,
    expr,
    from_json,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from lendloom.llm.columns import column, select_id_and_text
from lendloom.llm.components import connected_components
from lendloom.llm.kernels.bags import (
    Block,
    block_loss,
    make_block,
    pack_block,
    unpack_block,
)
from lendloom.llm.kernels.sentences import NoisyOr, count_cues, make_bags
from lendloom.llm.kernels.shingles import min_hash_bands
from lendloom.llm.optimize import minimise
from lendloom.llm.workers import map_batches, map_groups, use_small_batches
from lendloom.runtime import checkpoint, join_lookup, materialize, release_finished_jobs
from lendloom.sources import files

_ASSESSMENT_TYPE = (
    "struct<score double, offending array<struct<start long, end long, score double>>>"
)
_BAGS_SCHEMA = "is_toxic boolean, n_sentences long, sentences array<long>, cues array<int>, n_alike long"

# MinHash LSH, three-word shingles: 16 bands of 8 match 95% of pairs at similarity 0.8, 0.1% at 0.3.
_SHINGLE_WORDS, _BANDS, _BAND_SIZE = 3, 16, 8
_NO_CLUSTER = -1

# The block count scales with cue occurrences. Each training pass runs one task per block.
_OCCURRENCES_PER_BLOCK = 500_000
_MIN_BLOCKS = 4

# Release finished jobs after they have transferred this many bytes of weights and gradients.
_BYTES_PER_RELEASE = 16 << 20

# Prior log-odds for a sentence with no cues (bias) and a text with no sentences (leak).
_PRIOR = np.array([-8.0, -5.0])
_PRIOR_STRENGTH = 0.05
_NEGLIGIBLE_WEIGHT = 0.01

# Minimum fraction of the documents containing a strong cue that must be toxic.
_STRONG_CUE_SHARE = 0.9
_TIMES_SHOWN = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts of any length row by row, without truncation or a shuffle.

    A null or empty text has no sentences and gets the minimum score. Duplicate rows get the same
    score, ids are passed through, and empty input returns an empty result.
    """

    scorer: NoisyOr
    threshold: float = 0.5

    def assess(self, text: Column) -> Column:
        """Return a struct of ``score`` and ``offending`` (toxic sentences' start, end, score)."""
        scorer, threshold = self.scorer, self.threshold

        @arrow_udf(_ASSESSMENT_TYPE)
        def assess_toxicity(texts: pa.Array) -> pa.Array:
            return scorer.assess(texts, threshold)

        # Mark as nondeterministic so Spark evaluates it once instead of inlining it in each filter.
        return assess_toxicity.asNondeterministic()(text)

    def score(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``offending`` spans (character offsets) for each row."""
        use_small_batches(documents.sparkSession)
        texts_df = select_id_and_text(documents, id_col, text_col)
        scored_df = texts_df.select("doc_id", self.assess(F.col("text")).alias("found"))
        return scored_df.select("doc_id", "found.*")

    def keep_clean(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Filter to rows that score below the threshold, preserving all columns."""
        use_small_batches(documents.sparkSession)
        return documents.filter(
            self.assess(column(text_col, "string"))["score"] < self.threshold
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        saved = files.read_json(spark, path)
        return cls(NoisyOr(**saved["scorer"]), saved["threshold"])


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains on at most ``max_documents`` labelled documents, sampled by id hash.

    A word or stem is a cue if it occurs in at least two toxic documents and is at least
    ``min_lift`` times as common in toxic documents as in clean ones. Each document is reduced to a
    bag of cue occurrences, and Spark sums the loss over the bags. ``penalty`` is the L1
    regularisation strength, and ``significance`` is the p-value threshold for strong cues.
    """

    max_documents: int = 50_000
    min_lift: float = 2.0
    penalty: float = 0.5
    significance: float = 1e-5

    def fit(
        self,
        documents: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
    ) -> ToxicityModel:
        """Fit a model on ``labels``, where 1 is toxic and 0 is clean.

        Other labels and null ids are ignored, and an id with conflicting labels is toxic. Exact
        duplicates count once, as does each cluster of near-duplicates with the same label. If
        either class is missing, the model has no weights and classifies everything as clean.
        """
        sample = self._sample(
            select_id_and_text(documents, id_col, text_col), labels, id_col, label_col
        )
        sample = _with_duplicate_clusters(sample)
        class_counts = dict(
            sample.groupBy("is_toxic")
            .agg(F.round(F.sum(1 / F.col("n_alike"))))
            .collect()
        )
        if len(class_counts) < 2:
            return ToxicityModel(NoisyOr({}, *_PRIOR.tolist()))
        cues = self._cues(sample, class_counts[True], class_counts[False])
        bags = map_batches(sample, partial(make_bags, cues), _BAGS_SCHEMA)
        # Deduplicate bags and sum their weights. Decimals make the sum independent of row order.
        key_cols = bags.drop("n_alike").columns
        weight = expr("sum(CAST(1 / n_alike AS decimal(13, 12))) AS share")
        weighted_df = (
            bags.groupBy(*key_cols).agg(weight).withColumn("place", xxhash64(*key_cols))
        )
        return ToxicityModel(self._fit_bags(cues, checkpoint(weighted_df)))

    def _sample(
        self, texts_df: DataFrame, labels: DataFrame, id_col: str, label_col: str
    ) -> DataFrame:
        doc_id = column(id_col, "long")
        label = column(label_col, "int")
        sampled_df = (
            labels.filter(doc_id.isNotNull() & label.isin(0, 1))
            .groupBy(doc_id.alias("doc_id"))
            .agg(bool_or(label == 1).alias("is_toxic"))
            .orderBy(xxhash64("doc_id"))
            .limit(self.max_documents)
        )
        labelled_df = texts_df.join(broadcast(sampled_df), "doc_id").select(
            "text", "is_toxic"
        )
        deduped_df = labelled_df.distinct().withColumn(
            "doc_id", monotonically_increasing_id()
        )
        return materialize(deduped_df, "toxicity-sample")

    def _cues(self, sample: DataFrame, n_toxic: float, n_clean: float) -> list[str]:
        """Select cues by lift, counting each once per near-duplicate cluster and label."""
        cue_counts_df = map_batches(
            sample, count_cues, "cue string, family long, toxic long, clean long"
        )
        capped_sum_sql = "IF(family = {0}, sum({1}), least(sum({1}), 1)) AS {1}"
        totals_df = (
            cue_counts_df.groupBy("cue", "family")
            .agg(
                *[
                    expr(capped_sum_sql.format(_NO_CLUSTER, name))
                    for name in ("toxic", "clean")
                ]
            )
            .groupBy("cue")
            .agg(*[F.sum(name).alias(name) for name in ("toxic", "clean")])
        )
        toxic, clean = F.col("toxic"), F.col("clean")
        high_lift_df = totals_df.filter(
            (toxic > 1) & (toxic / n_toxic >= self.min_lift * clean / n_clean)
        )
        return sorted(high_lift_df.select("cue").toArrow()["cue"].to_pylist())

    def _fit_bags(self, cues: list[str], bags: DataFrame) -> NoisyOr:
        blocks = _blocks(bags).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            initial_model = self._optimise(cues, blocks, np.ones(len(cues)))
            weights = np.array([initial_model.weights.get(cue, 0.0) for cue in cues])
            if not (strong_cues := self._telling(bags, weights > 0)):
                return initial_model
            # Zero is a local optimum for any rare cue's weight, so initialise these weights high.
            weights[strong_cues] = max(-initial_model.bias, 1.0)
            template = {
                "is_toxic": True,
                "n_sentences": 1,
                "sentences": [0],
                "share": _TIMES_SHOWN,
            }
            synthetic_bags = pa.Table.from_pylist(
                [{**template, "cues": [cue]} for cue in strong_cues]
            )
            return self._optimise(cues, blocks, weights, make_block(synthetic_bags))
        finally:
            blocks.unpersist()

    def _telling(self, bags: DataFrame, has_weight: np.ndarray) -> list[int]:
        """Return indices of cues significantly associated with toxicity by the Chernoff bound.

        Toxic documents with the same set of nonzero-weight cues count once. Otherwise every rare
        word in a document with many near-duplicates would appear significant.
        """
        active_cues = from_json(
            lit(str(np.flatnonzero(has_weight).tolist())), "array<int>"
        )
        bags = bags.withColumn("share", least("share", lit(1)))
        deduped_toxic_df = (
            bags.filter("is_toxic")
            .groupBy("is_toxic", sort_array(array_intersect("cues", active_cues)))
            .agg(min_by("cues", "place").alias("cues"))
            .selectExpr("is_toxic", "cues", "1 AS share")
        )
        cue_counts_df = (
            deduped_toxic_df.union(
                bags.filter("NOT is_toxic").select(*deduped_toxic_df.columns)
            )
            .selectExpr(
                "int(is_toxic) AS label",
                "explode(array_distinct(cues)) AS cue",
                "share",
            )
            .groupBy("label", "cue")
            .agg(F.sum("share").cast("double"))
        )
        observed = np.zeros((2, len(has_weight)))
        n_sentences = np.ones(2)
        label, cue, count = (col.to_numpy() for col in cue_counts_df.toArrow().columns)
        observed[label, cue] = count
        totals_df = bags.groupBy("is_toxic").agg(
            expr("double(sum(share * n_sentences))")
        )
        for is_toxic, sentence_count in totals_df.collect():
            n_sentences[int(is_toxic)] += sentence_count
        expected = np.outer(
            n_sentences / n_sentences.sum(), np.maximum(observed.sum(0), 1)
        )
        log_likelihood_ratio = (
            observed * np.log(np.maximum(observed, 1) / expected)
        ).sum(0)
        is_enriched = observed[1] >= np.maximum(
            _STRONG_CUE_SHARE * observed.sum(0), expected[1]
        )
        return np.flatnonzero(
            is_enriched & (log_likelihood_ratio > -np.log(self.significance))
        ).tolist()

    def _optimise(
        self,
        cues: list[str],
        blocks: RDD,
        initial_weights: np.ndarray,
        extra_block: Block | None = None,
    ) -> NoisyOr:
        """Maximise the penalised likelihood, fitting weights as squares to keep them >= 0."""
        bytes_per_pass = 8 * (len(cues) + 3) * (blocks.getNumPartitions() + 1)
        release_cycle = itertools.cycle(range(1 + _BYTES_PER_RELEASE // bytes_per_pass))

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            if next(release_cycle) == 0:
                release_finished_jobs(blocks.context)
            intercepts, roots = params[:2], params[2:]
            loss_fn = partial(block_loss, intercepts, roots**2)
            partials = blocks.mapValues(loss_fn).collectAsMap()
            # Sum the blocks in a fixed order so the fitted model is deterministic.
            sums = sum(
                map(partials.get, sorted(partials)),
                loss_fn(extra_block) if extra_block else 0,
            )
            prior_grad = _PRIOR_STRENGTH * (intercepts - _PRIOR)
            loss = (
                sums[0]
                + self.penalty * (roots @ roots)
                + prior_grad @ (intercepts - _PRIOR) / 2
            )
            return loss, np.concatenate(
                [sums[1:3] + prior_grad, 2 * roots * (sums[3:] + self.penalty)]
            )

        initial_params = np.concatenate([_PRIOR, np.sqrt(initial_weights)])
        bias, leak, *roots = minimise(
            compute_loss_and_gradient, initial_params, max_steps=500, tolerance=1e-9
        ).tolist()
        weights = {word: root**2 for word, root in zip(cues, roots, strict=True)}
        return NoisyOr(
            {cue: w for cue, w in weights.items() if w > _NEGLIGIBLE_WEIGHT}, bias, leak
        )


def _with_duplicate_clusters(sample: DataFrame) -> DataFrame:
    """Add ``family`` (near-duplicate cluster id) and ``n_alike`` (same-label cluster members)."""
    minhash_fn = partial(min_hash_bands, _SHINGLE_WORDS, _BANDS, _BAND_SIZE)
    signatures_df = checkpoint(
        map_batches(sample, minhash_fn, "doc_id long, bands array<long>")
    )
    bands_df = signatures_df.selectExpr("doc_id AS b", "explode(bands) AS band")
    buckets_df = bands_df.groupBy("band").agg(
        F.min("b").alias("a"), F.count("*").alias("n")
    )
    edges_df = (
        join_lookup(bands_df, buckets_df.filter("n > 1"), "band")
        .filter("a < b")
        .select("a", "b")
    )
    clusters_df = connected_components(edges_df.distinct()).toDF("doc_id", "family")
    members_df = checkpoint(
        clusters_df.join(sample.select("doc_id", "is_toxic"), "doc_id")
    )
    sizes_df = members_df.groupBy("family", "is_toxic").agg(
        F.count("*").alias("n_alike")
    )
    lookup_df = join_lookup(members_df, sizes_df, "family", "is_toxic").drop("is_toxic")
    return join_lookup(sample, lookup_df, "doc_id").fillna(
        {"family": _NO_CLUSTER, "n_alike": 1}
    )


def _blocks(bags: DataFrame) -> RDD:
    """Partition bags into numbered blocks by content hash, so the assignment is deterministic."""
    [(occurrences,)] = bags.agg(F.sum(size("cues"))).collect()
    n_blocks = max(-(-occurrences // _OCCURRENCES_PER_BLOCK), _MIN_BLOCKS)
    assigned_df = bags.withColumns(
        {"block": pmod("place", n_blocks), "share": expr("double(share)")}
    )
    packed_df = map_groups(assigned_df, "block", pack_block, "block long, bags binary")
    partitioned_df = packed_df.repartitionById(n_blocks, F.col("block").cast("int"))
    return checkpoint(partitioned_df).rdd.map(unpack_block)
