"""Queries that run each corpus operator on a full table with production settings.

Each takes a session and a directory with ``documents``, ``labels``, ``pages`` or ``embeddings``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    size,
    sort_array,
    transform,
)

from lendloom.llm import spans
from lendloom.llm.exact_dedup import ExactDedup
from lendloom.llm.jaccard_join import JaccardJoin
from lendloom.llm.kernels.identifiers import SEED_KINDS
from lendloom.llm.license_scan import scan_licenses
from lendloom.llm.mixing import Mix, SourceMixer, round_robin_weights, word_count
from lendloom.llm.neighbours import ProjectionIndex
from lendloom.llm.packing import pack, tokenize
from lendloom.llm.pii import PiiExtractor
from lendloom.llm.secret_scan import PATTERN_KINDS, SecretScanner, label_samples
from lendloom.llm.toxicity import ToxicityModel, ToxicityTrainer
from lendloom.llm.url_filter import Rule, UrlModel, classify_urls, seed_urls
from lendloom.sources.tables import Tables

SOURCE_WEIGHTS = (1, 2, 3)

URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

TOKENIZER = "byte_bpe_50k.json"


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word count and its word allocation in a corpus-sized mix."""
    return fit_weighted_mix(Tables(spark, sf_dir).read("documents")).allocation()


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by kind, omitting the secret values."""
    documents = Tables(spark, sf_dir).read("documents")
    scanned_df = SecretScanner.fit(label_samples(documents)).scan(documents)
    return scanned_df.select(
        "doc_id", *spans.summary_columns(col("secrets"), PATTERN_KINDS)
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page's URL and the matching rule, if any."""
    model = UrlModel.fit(seed_urls(spark))
    return classify_urls(Tables(spark, sf_dir).read("pages"), model, URL_RULES)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, toxic sentence spans and holdout flag."""
    tables = Tables(spark, sf_dir)
    documents = tables.read("documents")
    model = train_toxicity_model(documents, tables.read("labels"))
    sentences = transform(
        "offending", lambda span: span.withField("kind", lit("sentence"))
    )
    return model.score(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= model.threshold).cast("int").alias("predicted"),
        spans.format_spans(sentences).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = Tables(spark, sf_dir).read("embeddings")
    knn_df = ProjectionIndex.build(embeddings).search(
        embeddings.filter("vec_id % 100 = 0"), k=10
    )
    return knn_df.withColumnRenamed("distance", "score")


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster at Jaccard similarity >= 0.9 on three-word shingles."""
    return JaccardJoin(
        Tables(spark, sf_dir).read("documents"), n=3, threshold=0.9
    ).components()


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in a 2,048-token sequence and its token id checksum."""
    return packing_manifest(Tables(spark, sf_dir).read("documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its exact-duplicate group."""
    dedup = ExactDedup.of_table(Tables(spark, sf_dir).read("documents"))
    return dedup.decisions().drop("file", "row_no")


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, their spans and the maximum coverage."""
    matches = col("matches")
    license_spans = transform(
        matches, lambda match: match.withField("kind", match["license"])
    )
    return scan_licenses(Tables(spark, sf_dir).read("documents")).select(
        "doc_id",
        size(matches).cast("long").alias("n_matches"),
        array_join(sort_array(array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        coalesce(array_max(matches["coverage"]), lit(0.0)).alias("coverage"),
        spans.format_spans(license_spans).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans and counts by kind, omitting the matched values."""
    pii_df = PiiExtractor().extract(Tables(spark, sf_dir).read("documents")).documents
    return pii_df.select("doc_id", *spans.summary_columns(col("spans"), SEED_KINDS))


def fit_weighted_mix(documents: DataFrame) -> Mix:
    """Fit a mix with the corpus's total word count and round-robin source weights of 1, 2 and 3."""
    weights = round_robin_weights(documents, SOURCE_WEIGHTS)
    return SourceMixer().fit(documents, word_count(col("text")), weights)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on 80% of the labels, holding out the rest for evaluation."""
    return ToxicityTrainer().fit(documents, labels.filter(~_is_held_out()))


def packed_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the ``packing_manifest`` rows with each chunk's token ``ids``."""
    return pack(_tokenize_documents(documents, tokenizer_dir)).placements


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's packed position. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    return pack(_tokenize_documents(documents, tokenizer_dir).drop("ids")).placements


def _tokenize_documents(documents: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    chunks_df = tokenize(
        documents, f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER}"
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


def _is_held_out() -> Column:
    return expr("crc32(CAST(doc_id AS string)) % 5 = 0")
