"""Tests for license scanning."""

import random
import textwrap

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.llm import queries
from lendloom.llm.__main__ import main
from lendloom.llm.kernels.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    WINDOW_SIZE,
    align,
    winnow,
)
from lendloom.llm.license_scan import scan_licenses, standard_templates
from tests.llm.corpus import documents, get_physical_plan, make_vocabulary
from tests.support import collect_by_key, connect_duckdb

WORD_IDS_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def collect_license_matches(spark, texts, **options):
    return [
        row.matches
        for row in scan_licenses(documents(spark, texts), **options).collect()
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 50), min_size=WINDOW_SIZE))
def test_winnowing_selects_a_fingerprint_in_every_window(hashes):
    selected = set(winnow(np.array(hashes)).tolist())
    assert all(
        selected & set(range(i, i + WINDOW_SIZE))
        for i in range(len(hashes) - WINDOW_SIZE + 1)
    )


@settings(deadline=None, database=None, max_examples=400)
@given(WORD_IDS_STRATEGY, WORD_IDS_STRATEGY, st.integers(-5, 10), st.integers(0, 6))
def test_banded_alignment_matches_full_matrix_reference(
    template, words, diagonal, band
):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        if abs(j - i - diagonal) <= band:
            pair_score = scores[i, j] + (MATCH if template[i] == words[j] else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, pair_score, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    result = align(np.array(template), np.array(words), diagonal, band)
    assert (
        result.score
        == scores.max()
        <= MATCH * result.matched
        <= MATCH * (result.end - result.start)
    )


def test_each_license_in_a_code_comment_matches_only_its_own_template(spark):
    names, license_texts = zip(*standard_templates(), strict=True)
    comments = [
        "\n * ".join(textwrap.wrap(" ".join(t.split()).upper(), 50))
        for t in license_texts
    ]
    texts = [f"Préface \U0001f600\n/* {comment} */ int main" for comment in comments]
    for name, comment, text, matches in zip(
        names, comments, texts, collect_license_matches(spark, texts)
    ):
        assert [(match.license, match.coverage) for match in matches] == [(name, 1.0)]
        assert text[matches[0].start : matches[0].end] == comment.rstrip("./:")


def test_coverage_is_the_fraction_of_template_words_matched(spark):
    words = make_vocabulary(100)
    edited = [
        *words[:20],
        "two",
        "more",
        *words[20:40],
        *words[45:70],
        "other",
        *words[71:],
    ]
    shuffled = random.Random(12).sample(words, 100)
    texts = [" ".join(variant) for variant in (edited, words[:70], shuffled, words * 2)]
    results = collect_license_matches(
        spark, texts, templates=[("own", " ".join(words))]
    )
    assert [[match.coverage for match in matches] for matches in results] == [
        [0.94],
        [],
        [],
        [1, 1],
    ]
    assert results[0][0][1:3] == (0, len(texts[0]))


def test_handles_edge_case_inputs(spark):
    near_misses = "Under the BSD License, Apache License, Version 1.1, or CC BY-XY 4.0. All rights"
    long_text = "filler " * 300_000 + "All rights reserved. " * 2_000
    texts = [
        None,
        "",
        near_misses,
        "reserved",
        long_text,
        "the MIT license",
        "the MIT license",
    ]
    df = documents(spark, texts, [None, 1, 2, 3, 4, 5, 5])
    assert [len(row.matches) for row in scan_licenses(df).collect()] == [
        0,
        0,
        0,
        0,
        2_000,
        1,
        1,
    ]
    assert scan_licenses(df.limit(0)).count() == 0
    assert collect_license_matches(spark, ["the MIT license"], templates=[]) == [[]]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(df, [("own", "too short")])


def test_finds_corpus_license_notices_without_a_shuffle(spark, data_dir, tmp_path):
    assert "Exchange" not in get_physical_plan(queries.license_matches(spark, data_dir))
    main(["license_matches", "--data", data_dir, "--out", f"{tmp_path}/out"])
    rows_by_id = collect_by_key(spark.read.parquet(f"{tmp_path}/out"), "doc_id")
    notices = {"MIT": "the MIT License.", "Apache-2.0": "Apache License, Version 2.0."}
    texts = (
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    for name, notice in notices.items():
        matched_ids = {
            doc_id
            for doc_id, row in rows_by_id.items()
            if name in row.licenses.split(",")
        }
        assert (
            set() < {doc_id for doc_id, text in texts if notice in text} <= matched_ids
        )
        assert matched_ids <= {
            doc_id for doc_id, text in texts if "license" in text.lower()
        }
