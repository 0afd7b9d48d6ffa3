"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import col

from lendloom.llm import queries
from lendloom.llm.secret_scan import KINDS, SecretScanner, label_samples
from lendloom.runtime import create_small_df
from tests.llm.corpus import (
    documents,
    is_native,
    format_spans,
    get_physical_plan,
    make_random_texts,
)
from tests.support import collect_by_key, connect_duckdb

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_ENTROPY_TOKEN = "q7ZxK2vB9mWj4RtY8pLc3NdH"


def find_spans_with_regex(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


@pytest.fixture(scope="module")
def scanner(spark, data_dir):
    return SecretScanner.fit(
        label_samples(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )


def test_pattern_spans_match_regex_reference(spark, scanner):
    fragments = [
        "PassWord",
        "api_key",
        "apikey",
        "to\u212aen",
        "token",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ]
    fragments += [
        "é",
        "\U0001f600",
        "AKIA",
        "ABCDEF12",
        "0123456789abcdef",
        "x",
        "=abcdefg",
        HIGH_ENTROPY_TOKEN,
    ]
    texts = make_random_texts(
        random.Random(2), [*fragments, "0123456789abcdef" * 2], 1_500
    )
    rows_by_id = collect_by_key(scanner.scan(documents(spark, texts)), "doc_id")
    assert {span.kind for row in rows_by_id.values() for span in row.secrets} == set(
        KINDS
    )
    for doc_id, text in enumerate(texts):
        secrets, expected = rows_by_id[doc_id].secrets, find_spans_with_regex(text)
        assert [span[:3] for span in secrets if span.kind != "random"] == expected
        assert all(text[span.start : span.end] == span.value for span in secrets)
        random_spans = [span for span in secrets if span.kind == "random"]
        assert not any(
            s.start < end and start < s.end
            for s in random_spans
            for _, start, end in expected
        )


def test_distinguishes_unseen_random_strings_from_identifiers(spark, scanner):
    rng = random.Random(3)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    alphabets += [string.ascii_lowercase + string.digits, "0123456789ABCDEF"]
    secrets = ["".join(rng.choices(rng.choice(alphabets), k=30)) for _ in range(400)]
    non_secrets = """
        internationalization AbstractSingletonProxyFactoryBean MAXIMUM_NUMBER_OF_ATTEMPTS
        calculate_monthly_payment_schedule docs/getting-started/installation counterrevolutionaries
        how-to-bake-sourdough-bread-2021 XMLHttpRequestEventTarget ------------------------
        12345678901234567890123 Donaudampfschifffahrtsgesellschaft shouldComponentUpdateTwice
    """.split()
    rows_by_id = collect_by_key(
        scanner.scan(documents(spark, non_secrets + secrets)), "doc_id"
    )
    flagged = [bool(rows_by_id[doc_id].secrets) for doc_id in sorted(rows_by_id)]
    assert not any(flagged[: len(non_secrets)])
    assert sum(flagged) >= 0.95 * len(secrets)


def test_randomness_scores_reflect_training_labels(spark):
    rows = [
        ("abab" * 9, True),
        ("aabb" * 9, False),
        (None, True),
        ("abab", None),
        ("", False),
    ]
    samples_df = create_small_df(spark, rows, "sample string, is_random boolean")
    ratios = samples_df.select(
        SecretScanner.fit(samples_df).randomness(col("sample"))
    ).collect()
    assert (
        ratios[0][0] > 0 > ratios[1][0]
        and ratios[2][0] is None
        and ratios[4][0] is None
    )
    assert not any(SecretScanner.fit(samples_df.limit(0)).ratios)


def test_handles_edge_case_inputs(spark, scanner):
    long_text = f"é token=abcdefgh {HIGH_ENTROPY_TOKEN} " * 20_000
    df = documents(
        spark,
        [None, "", HIGH_ENTROPY_TOKEN, HIGH_ENTROPY_TOKEN, long_text],
        [None, 1, 2, 2, 3],
    )
    secrets_per_doc = [row.secrets for row in scanner.scan(df).collect()]
    assert [len(secrets) for secrets in secrets_per_doc] == [0, 0, 1, 1, 40_000]
    assert secrets_per_doc[-1][-1].end == len(long_text) - 1
    assert SecretScanner.fit(label_samples(df.limit(0))).scan(df.limit(0)).count() == 0


def test_corpus_scan_is_native_and_matches_reference_without_a_shuffle(spark, data_dir):
    scanned_df = queries.secret_spans(spark, data_dir)
    assert is_native(scanned_df) and "Exchange" not in get_physical_plan(scanned_df)
    rows_by_id = collect_by_key(scanned_df, "doc_id")
    for doc_id, text in (
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        spans, row = find_spans_with_regex(text), rows_by_id[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    assert sum("random" in row.spans for row in rows_by_id.values()) < 0.01 * len(
        rows_by_id
    )
