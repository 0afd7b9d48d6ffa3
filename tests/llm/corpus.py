"""Helpers for building small test corpora. All words, numbers and credentials are synthetic."""

import random
import string

from pyspark.sql.functions import lit

from lendloom.runtime import create_small_df

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "row",
        "row_no",
        "key",
        "hash",
        "size",
        "length",
        "digest",
        "file",
        "label",
        "score",
    ),
    *(
        "spans",
        "kept",
        "count",
        "col",
        "content",
        "epochs",
        "_salt",
        "_metadata",
        "a.b",
    ),
)


def documents(spark, texts, ids=None):
    """Build a documents DataFrame that includes ``CLASHING_COLUMNS``. IDs default to 0, 1, ..."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df):
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS]
    )


def make_vocabulary(size, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(size)
    ]


def make_random_texts(rng, fragments, count, most=40):
    """Concatenate random fragments into texts with adjacent, nested and partial matches."""
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, most))) for _ in range(count)
    ]


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def is_native(df):
    return not any(
        keyword in get_physical_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
