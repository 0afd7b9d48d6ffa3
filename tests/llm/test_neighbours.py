"""Tests for nearest neighbour search against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lendloom.llm import queries
from lendloom.llm.kernels.projections import Leaves, Projection, Regions, build_leaves
from lendloom.llm.neighbours import ProjectionIndex, chi_square_quantile
from lendloom.runtime import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import connect_duckdb


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def validate_and_compute_recall(neighbours_df, vectors, k=10):
    """Validate distances, ranks and ordering, and return recall@k."""
    by_query, hits = defaultdict(list), 0
    for query_id, rank, vec_id, distance in sorted(neighbours_df.collect()):
        by_query[query_id].append((distance, vec_id))
        assert rank == len(by_query[query_id])
    for query_id, neighbours in by_query.items():
        exact_distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        exact_distances[query_id] = np.inf
        distances, ids = map(list, zip(*neighbours, strict=True))
        assert len(ids) == k and neighbours == sorted(neighbours)
        assert distances == pytest.approx(exact_distances[ids].tolist(), rel=1e-12)
        hits += len(set(ids) & set(np.argsort(exact_distances, kind="stable")[:k]))
    return hits / (k * len(by_query))


def test_chi_square_quantiles_match_reference_values():
    actual = [chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.99, 12))]
    assert actual == pytest.approx([3.8415, 2 * math.log(2), 26.217], abs=1e-3)


def test_recall_across_shards_and_blocks_with_a_heavily_duplicated_vector(
    spark, tmp_path
):
    vectors = np.random.default_rng(7).normal(size=(3_000, 24))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    ProjectionIndex.build(df, f"{tmp_path}/index", shard_values=20_000)
    index = ProjectionIndex.load(spark, f"{tmp_path}/index")
    neighbours_df = index.search(
        df.filter("vec_id % 20 = 0"), block_values=1_500
    ).cache()
    assert len(index.shards_by_region) == 4 < sum(index.shards_by_region)
    assert (
        neighbours_df.count() == 1_500
        and validate_and_compute_recall(neighbours_df, vectors) >= 0.95
    )
    assert [
        row.vec_id for row in sorted(neighbours_df.filter("query_id = 0").collect())
    ] == [*range(3, 33, 3)]


def test_stopping_criterion_prunes_distant_clusters():
    rng = np.random.default_rng(8)
    project = Projection(12, 0)
    vectors = rng.normal(size=(4_096, 32)) + np.repeat(
        50 * rng.normal(size=(16, 32)), 256, axis=0
    )
    columns = {"vec_id": range(4_096), "vector": list(vectors), "width": [32] * 4_096}
    columns |= dict.fromkeys(("region", "shard"), [0] * 4_096)
    leaves = Leaves(build_leaves(project, pa.table(columns)))
    # Overwrite the other clusters with the query, so any unpruned vector shows up at distance 0.
    leaves.vectors[leaves.ids >= 256] = vectors[0]
    query = np.zeros(1, int), vectors[:1], project(vectors[:1]), np.full(1, np.inf)
    ids, distances = leaves.search(*query, k=10, reach=23.0)
    assert 0 < ids.min() and ids.max() < 256
    regions = Regions.fit(project, project(vectors), depth=4)
    query_batch = pa.record_batch(
        {"vector": [vectors[0]], "width": [32], "bound": [distances.max()]}
    )
    [visited], [assigned] = regions.visit(23.0, [query_batch]), regions.place(
        [query_batch]
    )
    assert assigned["region"][0] in visited["region"] and len(visited) <= 4


def test_handles_edge_case_inputs(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (4, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    )
    index = ProjectionIndex.build(df)
    expected = [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert sorted(row[:3] for row in index.search(df).collect()) == expected
    assert index.search(df.limit(0)).count() == 0
    assert ProjectionIndex.build(df.limit(0)).search(df).count() == 0


def test_recall_on_the_corpus(spark, data_root):
    corpus_dir = f"{data_root}/sf0.1"
    rows = (
        connect_duckdb(corpus_dir)
        .sql("SELECT embedding FROM embeddings ORDER BY vec_id")
        .fetchall()
    )
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, corpus_dir), np.array(rows)[:, 0]
        )
        >= 0.9
    )
