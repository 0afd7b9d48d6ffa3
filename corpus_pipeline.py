"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory.
All but the last preserve the schema of ``documents``, including any extra columns. Null text is
treated as empty, long text is never truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.llm import queries
from lendloom.llm.exact_dedup import ExactDedup
from lendloom.llm.jaccard_join import JaccardJoin
from lendloom.runtime import materialize
from lendloom.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``labels`` and drop each row whose text scores 0.5 or higher."""
    return queries.train_toxicity_model(
        docs, Tables(spark, sf_dir).read("labels")
    ).keep_clean(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep one row with the largest id, even on ties."""
    return ExactDedup.of_table(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each connected component.

    Documents match at a Jaccard similarity threshold of 0.8 on five-word shingles. Rows that share
    an id are kept or dropped together. Rows with a null id or no words are always kept.
    """
    return JaccardJoin(docs, n=5, threshold=0.8).survivors()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times so that sources match their target weights.

    Null is treated as its own source. Rows with the same id and source are sampled together.
    """
    return queries.fit_weighted_mix(docs).resample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token chunks of every row, including duplicates, into 2,048-token sequences.

    To rebuild a sequence, concatenate the token ``ids`` for its ``sequence_id`` in ``offset`` order.
    """
    return queries.packed_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
