"""PII detection using bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers can be validated, so they serve as
seeds. Their surrounding words are patterns, which form a bipartite graph with the distinct entities
they match. A pattern's confidence reflects the average score of its entities. Reliable patterns
propagate scores to the other identifiers they match, which in turn support further patterns. For
example, ``call me at _`` is learned from international numbers and then finds local ones.

Generic contexts such as ``of the _`` occasionally contain seeds but do not indicate PII. A second
pass therefore counts the distinct ordinary words in each context and prunes the contexts they
dominate. These counts can only grow with more texts, so a context pruned on a sample is not counted
again. Every remaining context is counted over all texts.

The graph and counts cover the whole corpus. Entities and ordinary words are deduplicated per
pattern, so duplicates add no evidence.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from lendloom.llm.columns import select_id_and_text
from lendloom.llm.kernels.contexts import BITMAP_WORDS, ordinary_fillers, with_keys
from lendloom.llm.kernels.identifiers import find_mentions
from lendloom.llm.workers import map_batches
from lendloom.runtime import broadcast_if_small, checkpoint, join_lookup, materialize

DISCOVERED_KIND = "identifier"

# Ordinary words are counted on successive 1-in-N samples. The last pass scans all texts.
_SAMPLING_MODULI = (16, 4, 1)

_MENTIONS_SCHEMA = """
    doc_id long,
    mentions array<struct<kind string, start long, end long, entity long, patterns array<string>>>
"""


@dataclass(frozen=True)
class PiiResult:
    """The result of ``PiiExtractor.extract``.

    ``documents`` contains ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) per input row.
    Character offsets are zero-based and end-exclusive. Spans are ordered by kind, with discovered
    identifiers last, and then by start. ``patterns`` contains each reliable ``pattern`` and its
    ``confidence``.
    """

    documents: DataFrame
    patterns: DataFrame


@dataclass(frozen=True)
class PiiExtractor:
    """Extracts PII using patterns with a confidence of at least ``min_confidence``.

    Confidence is ``sum(entity scores) / (entity count + 1)``, smoothed so that a few chance seed
    matches are not enough. Seeds score 1, and discovered entities score ``decay`` times their best
    pattern's confidence, which limits semantic drift. A pattern is eligible only if entities make
    up at least ``min_specificity`` of its distinct fillers, including ordinary words.
    """

    min_confidence: float = 0.8
    decay: float = 0.95
    iterations: int = 3
    min_specificity: float = 0.02

    def extract(
        self, documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> PiiResult:
        """Extract seed spans from each text, plus discovered spans that do not overlap them.

        Texts are scanned in full, and null or empty texts have no spans. Duplicate rows are
        preserved, ids are only passed through, and empty input returns empty results.
        """
        texts = select_id_and_text(documents, id_col, text_col)
        scanned = map_batches(texts, find_mentions, _MENTIONS_SCHEMA)
        docs = materialize(
            scanned.withColumn("row_no", monotonically_increasing_id()), "mentions"
        )
        mentions = docs.select("row_no", inline("mentions"))
        graph = (
            mentions.select(explode("patterns").alias("pattern"), "entity", "kind")
            .groupBy("pattern", "entity")
            .agg(bool_or(col("kind").isNotNull()).alias("is_seed"))
        )
        patterns, entities = self._bootstrap(self._specific(checkpoint(graph), texts))
        span = struct(lit(DISCOVERED_KIND).alias("kind"), "start", "end")
        discoveries = (
            join_lookup(mentions.filter("kind IS NULL"), entities, "entity")
            .filter("score IS NOT NULL")
            .groupBy("row_no")
            .agg(sort_array(collect_list(span)).alias("discoveries"))
        )
        seeds = "filter(transform(mentions, m -> (m.kind, m.start, m.end)), m -> isnotnull(m.kind))"
        spans = f"concat({seeds}, coalesce(discoveries, array())) AS spans"
        joined = docs.join(broadcast_if_small(discoveries), "row_no", "left")
        return PiiResult(joined.selectExpr("doc_id", spans), patterns)

    def _specific(self, graph: DataFrame, texts: DataFrame) -> DataFrame:
        """Keep edges whose pattern can reach ``min_confidence`` and meets ``min_specificity``."""
        entity_counts = graph.groupBy("pattern").agg(count("*").alias("n"))
        candidates = entity_counts.filter(
            expr("round(n / (n + 1), 9)") >= self.min_confidence
        )
        keyed = checkpoint(
            map_batches(candidates, with_keys, "pattern string, n long, key long")
        )
        specificity = expr("n / (n + zeroifnull(n_ordinary))")
        for modulus in _SAMPLING_MODULI:
            if keyed.isEmpty():
                break
            sample = texts.filter(xxhash64("text") % modulus == 0)
            counts = keyed.join(_count_ordinary_words(sample, keyed), "key", "left")
            keyed = checkpoint(
                counts.filter(specificity >= self.min_specificity)[keyed.columns]
            )
        specific_patterns = keyed.selectExpr("pattern", "true AS is_specific")
        edges = join_lookup(graph, specific_patterns, "pattern").filter("is_specific")
        return checkpoint(edges.drop("is_specific"))

    def _bootstrap(self, graph: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Alternate pattern and entity scoring up to ``iterations`` or until no entity is added."""
        scored_edges = graph.withColumn("score", lit(0.0))
        n_discovered = 0
        for _ in range(max(self.iterations, 1)):
            confidence = expr(
                "sum(IF(is_seed, 1, score)) / (count(*) + 1) AS confidence"
            )
            scored_patterns = scored_edges.groupBy("pattern").agg(confidence)
            patterns = scored_patterns.filter(
                F.round("confidence", 9) >= self.min_confidence
            )
            entities = checkpoint(
                join_lookup(graph.filter("NOT is_seed"), patterns, "pattern")
                .filter("confidence IS NOT NULL")
                .groupBy("entity")
                .agg((self.decay * F.max("confidence")).alias("score"))
            )
            n_previous = n_discovered
            n_discovered = entities.count()
            if n_discovered == n_previous:
                break
            scored_edges = join_lookup(graph, entities, "entity")
        return patterns, entities


def _count_ordinary_words(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count distinct ordinary words (``n_ordinary``) per pattern ``key``.

    Keys are broadcast as a fixed-size bitmap, so the result may include extra keys. False positives
    shuffle more fillers as the bitmap fills up, but there are no false negatives.
    """
    word_idx = expr(f"shiftrightunsigned(key, 6) % {BITMAP_WORDS} AS word")
    masks = patterns.groupBy(word_idx).agg(
        expr("bit_or(shiftleft(1L, int(key & 63))) AS bits")
    )
    table = masks.toArrow()
    bitmap = np.zeros(BITMAP_WORDS, np.uint64)
    bitmap[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    find_fillers = partial(
        ordinary_fillers, texts.sparkSession.sparkContext.broadcast(bitmap)
    )
    fillers = map_batches(texts, find_fillers, "key long, filler long").distinct()
    return fillers.groupBy("key").agg(count("*").alias("n_ordinary"))
