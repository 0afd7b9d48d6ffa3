"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendloom.llm import queries, sql
from lendloom.llm.components import connected_components
from lendloom.llm.jaccard_join import JaccardJoin
from lendloom.llm.kernels import shingles
from lendloom.llm.kernels.count_tree import CountTree, count_vectors
from lendloom.runtime import TASK_ROWS_SETTING, session_settings, create_small_df
from tests.llm.corpus import documents, make_vocabulary
from tests.support import assert_matches_sql


def shingle_set(text, n):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words}


def find_similar_pairs(texts, n, threshold):
    sets = [shingle_set(text, n) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    return {
        (a, b) for (a, x), (b, y) in pairs if x and len(x & y) >= threshold * len(x | y)
    }


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicate_texts(seed):
    """Generate edit chains near the threshold, a large near-duplicate cluster and boilerplate."""
    rng = random.Random(seed)
    vocab = make_vocabulary(2_000)
    texts = []
    for length in (1, 2, 5, 12, 30, 60, 150, 200, 440, 900):
        words = rng.choices(vocab, k=length)
        for _ in range(10):
            for _ in range(rng.randint(0, 1 + length // 40)):
                pos = rng.randrange(len(words) + 1)
                words[pos : pos + rng.randint(0, 1)] = rng.choices(
                    vocab, k=rng.randint(0, 1)
                )
            texts.append(" ".join(words))
    base = rng.choices(vocab, k=90)
    for _ in range(80):
        edits = rng.sample(range(90), rng.randint(0, 3))
        texts.append(
            " ".join(rng.choice(vocab) if i in edits else w for i, w in enumerate(base))
        )
    texts += [
        " ".join(base[:60] + rng.choices(vocab, k=rng.randint(1, 40)))
        for _ in range(40)
    ]
    return rng.sample(texts, len(texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbéÉ\0 \n\x0b\u00a0", max_size=150), min_size=1),
    st.integers(1, 4),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, n):
    hashed = [
        set(hashes) for hashes in shingles.shingle_sets(pa.array(texts, pa.string()), n)
    ]
    raw = [shingle_set(text, n) for text in texts]
    assert [len(x & y) for x in hashed for y in hashed] == [
        len(x & y) for x in raw for y in raw
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 3_000), st.integers(50, 100), st.floats(0, 1), st.integers(0, 99))
def test_sets_at_threshold_share_enough_signatures(
    n_shared, threshold_pct, split_ratio, seed
):
    n_differing = n_shared * (100 - threshold_pct) // threshold_pct
    union = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_differing, dtype=np.uint64
    )
    n_left_only = round(split_ratio * n_differing)
    left, right = (
        set(shingles.signatures(np.sort(hashes), Fraction(threshold_pct, 100)).tolist())
        for hashes in (union[: n_left_only + n_shared], union[n_left_only:])
    )
    shared_by_level = Counter(
        signature & shingles.LEVEL_MASK for signature in left & right
    )
    assert any(
        n >= 1 << (level - shingles.SPARE_SHIFT) for level, n in shared_by_level.items()
    )


def test_count_tree_search_matches_linear_scan():
    sets = [
        s
        for s in shingles.shingle_sets(
            pa.array(make_near_duplicate_texts(1) + make_near_duplicate_texts(2)), 3
        )
        if len(s)
    ]
    points = count_vectors(sets)
    tree = CountTree(points)
    full_mask = np.ones(len(points), bool)
    for point in points:
        is_match = 10 * np.minimum(points, point).sum(1) >= 9 * np.maximum(
            points, point
        ).sum(1)
        assert sorted(tree.search(point, Fraction(9, 10), full_mask)) == [
            *np.flatnonzero(is_match)
        ]


def test_components_match_brute_force_with_tiling(spark, at_any_size):
    texts = make_near_duplicate_texts(3)
    join = JaccardJoin(documents(spark, texts), n=3, threshold=0.9, tile_sets=16)
    labels = label_connected_components(
        len(texts), find_similar_pairs(texts, 3, Fraction(9, 10))
    )
    expected = [
        (i, len(shingle_set(text, 3)), labels[i]) for i, text in enumerate(texts)
    ]
    with session_settings(spark, {TASK_ROWS_SETTING: "100000"}):
        assert sorted(join.components().collect()) == expected


def test_links_include_all_similar_pairs_of_distinct_sets(spark):
    texts = make_near_duplicate_texts(4)
    sets = [shingle_set(text, 5) for text in texts]
    first_ids = [sets.index(s) for s in sets]
    pairs = find_similar_pairs(texts, 5, Fraction(4, 5))
    expected = [
        (a, b, first_ids[b] == a)
        for a, b in pairs
        if first_ids[a] == a and first_ids[b] in (a, b)
    ]
    links_df = JaccardJoin(documents(spark, texts), tile_sets=16).links()
    assert sorted(links_df.collect()) == sorted(expected)


def test_handles_edge_case_inputs(spark):
    ten_words = "a b c d e f g h i j"
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, ten_words),
        (4, ten_words),
        (None, ten_words),
        (-5, ten_words[:-2].upper()),
    ]
    rows += [
        (6, ten_words[4:]),
        (7, "É"),
        (8, "é"),
        (9, long_text),
        (10, f"{long_text} more"),
    ]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    join = JaccardJoin(docs_df, n=1, threshold=0.9)
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 10, -5),
        (4, 10, -5),
        (None, 10, None),
    ]
    expected += [
        (-5, 9, -5),
        (6, 8, 6),
        (7, 1, 7),
        (8, 1, 8),
        (9, 200_000, 9),
        (10, 200_001, 9),
    ]
    assert Counter(join.components().collect()) == Counter(expected)
    assert join.survivors().collect() == [
        r for r in docs_df.collect() if r.doc_id not in (4, 10)
    ]
    assert JaccardJoin(docs_df.limit(0)).components().count() == 0
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(docs_df, threshold=0).components()


def test_graph_contraction_merges_long_chains_and_stars(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(500, n) for n in range(200, 400)]
        + [(601, 600)]
    )
    with session_settings(spark, {TASK_ROWS_SETTING: "40"}):
        actual = dict(
            connected_components(
                create_small_df(spark, edges, "a long, b long")
            ).collect()
        )
    labels = label_connected_components(602, edges)
    assert actual == {node: labels[node] for edge in edges for node in edge}


def test_jaccard_components_match_reference_sql(spark, data_dir):
    actual_df = queries.jaccard_components(spark, data_dir)
    assert_matches_sql(actual_df, sql.get_query("jaccard_components"), data_dir)
