"""Tests for weighted source mixing."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from lendloom.llm import queries
from lendloom.llm.mixing import SourceMixer, round_robin_weights, word_count
from lendloom.runtime import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_by_key

DOC_SIZE_SCHEMA = "doc_id long, source string, n long"


def weights(spark, **by_source):
    return create_small_df(spark, by_source.items(), "source string, weight double")


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [
        None,
        "",
        " \t\n",
        "a",
        " a\x0bb\x0cc\rd ",
        "a\u00a0b\u2003c\x1cd",
        "w " * 200_000,
    ]
    counts_df = create_small_df(spark, zip(texts), "text string").select(
        word_count(col("text"))
    )
    assert [n for (n,) in counts_df.collect()] == [0, 0, 0, 1, 4, 1, 200_000]


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sorted_sources = ["", "B", "a", "a10", "a2", "\uff5e", "\U0001f600", None]
    df = create_small_df(spark, zip(sorted_sources[::-1] * 2), "source string")
    weight_by_source = dict(round_robin_weights(df, (1, 2, 3)).collect())
    assert [weight_by_source[source] for source in sorted_sources] == [
        1,
        2,
        3,
        1,
        2,
        3,
        1,
        2,
    ]


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Of 1,000 words, c is capped at 30. Then b's share of 647 is capped at 600, leaving 370 for a.
    rows = [(0, "a", 790), (1, "b", 200), (2, "c", 10), (3, "empty", None)]
    weights_df = weights(spark, a=1.0, b=2.0, c=3.0, empty=1.0, absent=5.0)
    mix = SourceMixer().fit(
        create_small_df(spark, rows, DOC_SIZE_SCHEMA), col("n"), weights_df
    )
    actual = {row.source: (row.target, row.taken) for row in mix.allocation().collect()}
    assert actual == {"a": (370, 0), "b": (600, 600), "c": (30, 30), "empty": (0, 0)}


def test_threshold_sampling_matches_sorting_by_hash(spark, at_any_size):
    rng = random.Random(1)
    rows = [(n, rng.choice("aaaaabbc"), rng.randint(0, 400)) for n in range(20_000)]
    df = create_small_df(spark, rows, DOC_SIZE_SCHEMA)
    mixer = SourceMixer()
    mix = mixer.fit(df, col("n"), weights(spark, a=1.0, b=2.0, c=1.0))
    rows_by_id = collect_by_key(mix.allocation(), "doc_id")
    rows_by_source = defaultdict(list)
    for _, doc_id in sorted(df.select(mixer.placing()["hash"], "doc_id").collect()):
        rows_by_source[rows_by_id[doc_id].source].append(rows_by_id[doc_id])
    for sorted_rows in rows_by_source.values():
        epochs, remaining = divmod(
            int(sorted_rows[0].target + 0.5), sorted_rows[0].source_size
        )
        for row in sorted_rows:
            assert row.taken == row.size * (epochs + (2 * remaining >= row.size))
            remaining -= row.size


def test_larger_budget_samples_a_superset_of_smaller_budget(spark):
    df = create_small_df(
        spark, [(n, "ab"[n % 2], 1 + n % 17) for n in range(500)], DOC_SIZE_SCHEMA
    )
    weights_df = weights(spark, a=1.0, b=3.0)
    small_sample, large_sample = (
        Counter(
            SourceMixer()
            .fit(input_df, col("n"), weights_df, budget)
            .resample(input_df)
            .collect()
        )
        for input_df, budget in ((df, 1_000), (df.repartition(3), 5_000))
    )
    assert small_sample < large_sample
    assert sum(row.n for row in large_sample.elements()) == pytest.approx(5_000, abs=17)


def test_handles_edge_case_inputs_and_preserves_columns(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "z z"),
        (2, None, None),
        (3, None, ""),
    ]
    df = create_small_df(spark, rows, "doc_id long, source string, text string")
    df = with_clashing_columns(df)
    mix = queries.fit_weighted_mix(df)
    copies = Counter(
        (row.doc_id, row.target, row.copies) for row in mix.allocation().collect()
    )
    assert copies == {(1, 2, 1): 2, (None, 4, 2): 1, (2, 4, 2): 1, (3, 4, 2): 1}
    mixed_df = mix.resample(df)
    assert mixed_df.columns == df.columns and set(mixed_df.collect()) == set(
        df.collect()
    )
    assert queries.fit_weighted_mix(df.limit(0)).allocation().count() == 0


def test_each_corpus_source_is_within_tolerance_of_its_target(spark, data_dir):
    mix = queries.source_mix(spark, data_dir).toPandas()
    sources = mix.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 0.5).all()
    assert (mix.taken <= 3 * mix["size"]).all()
