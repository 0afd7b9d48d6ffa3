"""Approximate nearest neighbours by stable projections, a kd-tree and a chi-square stopping test.

A Gaussian random projection maps vectors to a few dimensions, so the ratio of projected to true
squared distance is chi-square distributed. A query traverses a kd-tree of the projections, nearest
first, and verifies candidates against the original vectors. It stops once any vector closer than
its k-th best would have been visited with the chosen confidence. Each true neighbour is therefore
found with at least that probability for any data distribution; clustering only improves speed.

The upper levels of the tree partition the space into regions, and each region is hash-partitioned
by id into shards of bounded size, so duplicate vectors do not cause skew. A query first probes one
shard of its home region, then only the regions that the stopping test does not prune. Queries are
cogrouped with those shards in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from lendloom.functions import sql
from lendloom.llm.columns import column
from lendloom.llm.kernels import projections as kernel
from lendloom.llm.kernels.projections import Projection, Regions
from lendloom.llm.workers import map_batches
from lendloom.runtime import checkpoint, new_work_dir
from lendloom.sources import files

_ASSIGNED_VECTORS_SCHEMA = "vec_id long, vector array<double>, width int, region long"
_PROBES_SCHEMA = (
    "vec_id long, vector array<double>, width int, home long, bound double, region long"
)
_LEAVES_SCHEMA = """
    width int, region long, shard long, leaf long, low array<double>, high array<double>,
    ids array<long>, points array<double>, vectors array<double>
"""
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, distance double"

# Target number of vector components per shard and per query block.
VALUES_PER_TASK = 1 << 20

# Regions are fitted on the projections of a sample. They affect search cost, not recall.
MAX_REGION_DEPTH = 12
SAMPLE_PER_REGION = 32


@dataclass(frozen=True)
class ProjectionIndex:
    """A persisted nearest-neighbour index over the valid vectors in a DataFrame.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or that contain a
    null, NaN or infinity. Results are deduplicated by id. Only vectors of the same length are
    compared. An empty index or query set returns an empty result.
    """

    leaves: DataFrame
    regions: Regions
    shards_by_region: Sequence[int]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        path: str | None = None,
        dimensions: int = 12,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        shard_values: int = VALUES_PER_TASK,
    ) -> ProjectionIndex:
        """Build the index in the new directory ``path``, defaulting to a shared work directory."""
        spark = df.sparkSession
        vectors = _filter_valid_vectors(df, id_col, vector_col)
        path = path or new_work_dir(spark, "projection-index")
        regions = _fit_regions(vectors, Projection(dimensions, seed), shard_values)
        assigned = map_batches(vectors, regions.place, _ASSIGNED_VECTORS_SCHEMA)
        shard_counts = _shard_counts_by_region(assigned, regions, shard_values)
        shards = assigned.withColumn("shard", _assign_shard(shard_counts)).groupBy(
            "width", "region", "shard"
        )
        build = partial(kernel.build_leaves, regions.project)
        shards.applyInArrow(lambda shard: build(shard), _LEAVES_SCHEMA).write.parquet(
            f"{path}/leaves"
        )
        files.write_json(
            spark, f"{path}/index.json", {"shards": shard_counts, **asdict(regions)}
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ProjectionIndex:
        metadata = files.read_json(spark, f"{path}/index.json")
        regions = Regions(
            Projection(**metadata["project"]), metadata["axes"], metadata["cuts"]
        )
        return cls(
            spark.read.schema(_LEAVES_SCHEMA).parquet(f"{path}/leaves"),
            regions,
            metadata["shards"],
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 0.97,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        block_values: int = VALUES_PER_TASK,
    ) -> DataFrame:
        """Return ``query_id``, one-based ``rank``, ``vec_id`` and exact Euclidean ``distance``.

        Each query returns ``k`` neighbours, or all candidates if there are fewer. The vector with
        the query's own id is excluded. Ties are broken by the smaller id.
        """
        regions = self.regions
        shard_counts = self.shards_by_region
        quantile = chi_square_quantile(confidence, regions.project.dimensions)
        search = partial(kernel.search_shard, regions.project, k, quantile)

        def probe_shards(
            region_probes: DataFrame, shard_probes: DataFrame
        ) -> DataFrame:
            """Search the shards in ``shard_probes``, sizing query blocks from ``region_probes``."""
            block_counts = _shard_counts_by_region(region_probes, regions, block_values)
            keys = ("width", "region", "shard", "block")
            leaves = self.leaves.withColumn(
                "block", _explode_shards(block_counts)
            ).groupBy(*keys)
            cogrouped = leaves.cogroup(
                shard_probes.withColumn("block", _assign_shard(block_counts)).groupBy(
                    *keys
                )
            )
            return cogrouped.applyInArrow(
                lambda shard, block: search(shard, block), _NEIGHBOURS_SCHEMA
            )

        vectors = _filter_valid_vectors(queries, id_col, vector_col).groupBy("vec_id")
        vectors = vectors.agg(F.min("vector").alias("vector")).withColumn(
            "width", size("vector")
        )
        vectors = checkpoint(
            map_batches(vectors, regions.place, _ASSIGNED_VECTORS_SCHEMA)
        )
        home_probes = vectors.withColumns(
            {"shard": _assign_shard(shard_counts), "bound": lit(math.inf)}
        )
        home_matches = checkpoint(probe_shards(vectors, home_probes))
        bounds = home_matches.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.max("distance")).alias("bound")
        )
        bounded = vectors.withColumnRenamed("region", "home").join(
            bounds, "vec_id", "left"
        )
        bounded = checkpoint(bounded.fillna(math.inf, "bound"))
        probes = map_batches(bounded, partial(regions.visit, quantile), _PROBES_SCHEMA)
        is_unvisited = (col("region") != col("home")) | (
            col("shard") != _assign_shard(shard_counts)
        )
        other_matches = probe_shards(
            probes,
            probes.withColumn("shard", _explode_shards(shard_counts)).filter(
                is_unvisited
            ),
        )

        candidates = home_matches.union(other_matches).groupBy("query_id", "vec_id")
        candidates = candidates.agg(F.min("distance").alias("distance"))
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "distance")
        return ranked.filter(col("rank") <= k)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square inverse CDF with ``dof`` degrees of freedom by bisection."""
    if not 0 < probability < 1:
        raise ValueError("a confidence lies strictly between 0 and 1")

    def cdf(value: float) -> float:
        powers = (dof / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(p * math.log(value / 2) - value / 2 - math.lgamma(p + 1))
            for p in powers
        )

    low, high = 0.0, 4.0 * dof + 200
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col, "long").alias("vec_id"),
        column(vector_col, "array<double>").alias("vector"),
    )
    max_abs = "greatest(array_max(vector), -array_min(vector))"
    no_nulls = "size(array_compact(vector)) = size(vector)"
    is_valid = f"vec_id IS NOT NULL AND {no_nulls} AND {max_abs} > 0 AND {max_abs} < double('inf')"
    return vectors.filter(is_valid).withColumn("width", size("vector"))


def _fit_regions(
    vectors: DataFrame, projection: Projection, shard_values: int
) -> Regions:
    """Fit about one region per shard on a sample, limited by ``MAX_REGION_DEPTH``."""
    n_rows, n_values = vectors.agg(count("*"), zeroifnull(F.sum("width"))).first()
    depth = min((n_values // shard_values).bit_length(), MAX_REGION_DEPTH)
    sample_size = SAMPLE_PER_REGION << depth
    sampled = vectors.filter(
        pmod(F.hash("vec_id"), lit(max(n_rows // sample_size, 1))) == 0
    )
    points = map_batches(
        sampled,
        partial(kernel.projected, projection),
        "vec_id long, point array<double>",
    )
    sample = [
        row.point
        for row in points.orderBy(xxhash64("vec_id"), "point").take(sample_size)
    ]
    return Regions.fit(projection, np.array(sample), depth)


def _shard_counts_by_region(
    vectors: DataFrame, regions: Regions, shard_values: int
) -> list[int]:
    """Return each region's shard count, targeting ``shard_values`` vector components per shard."""
    totals = dict(vectors.groupBy("region").sum("width").collect())
    return [
        totals.get(region, 0) // shard_values + 1
        for region in range(len(regions.axes) + 1)
    ]


def _assign_shard(counts: Sequence[int]) -> Column:
    return expr(
        f"pmod(xxhash64(vec_id), {sql.constant(counts, 'array<long>')}[int(region)])"
    )


def _explode_shards(counts: Sequence[int]) -> Column:
    return expr(
        f"explode(sequence(0L, {sql.constant(counts, 'array<long>')}[int(region)] - 1))"
    )
