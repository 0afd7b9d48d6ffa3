"""Exact Jaccard similarity self-join on word n-grams, using R-trees of count vectors.

Shingles are hashed into groups, and each document's per-group counts form a point in an R-tree. The
sum of element-wise minima is an upper bound on its overlap with a point or a bounding box, and the
remaining candidate pairs are verified on their shingles. A corpus does not fit in a single tree, so
the work is partitioned first:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Similar sets match exactly on some groups. These signatures act as blocking keys: sets that share
   one are assigned to the same cell. Each set can drop its most frequent signatures, so boilerplate
   alone produces few candidates.
3. Large cells are split into tiles of bounded size, with one tree per tile.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from lendloom.llm.columns import wrap_rows_in_struct, column, select_id_and_text
from lendloom.llm.components import connected_components
from lendloom.llm.kernels import shingles
from lendloom.llm.kernels.count_tree import join_tiles
from lendloom.llm.workers import map_batches, map_groups
from lendloom.runtime import broadcast_if_small, checkpoint, join_lookup, materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signatures binary"
_BUCKETED_SCHEMA = (
    "bucket long, signature binary, doc_id binary, detour binary, count binary"
)
_SHARED_SIGNATURES_SCHEMA = (
    "signature long, doc_id long, delegate long, sharers long, cell long"
)
_SHINGLE_SETS_SCHEMA = "doc_id long, n_shingles long, shingles binary"
_TILE_KEYS = ("cell", "first", "second")

_SIGNATURES_PER_BUCKET = 250_000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``n``-word shingle sets have Jaccard similarity >= ``threshold``.

    The full text is tokenised on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``n`` words forms a single shingle. Rows with no words, null text or a null id never match. Rows
    that share an id are treated as one document with the union of their links, and all of them are
    returned. An empty input gives empty results.

    Each side of a tile holds about ``tile_sets`` sets or ``tile_shingles`` shingles. Results are
    exact at any threshold, but below 0.7 most documents of similar size fall into the same cell.
    """

    documents: DataFrame
    n: int = 5
    threshold: float = 0.8
    id_col: str = "doc_id"
    text_col: str = "text"
    tile_sets: int = 1024
    tile_shingles: int = 1 << 19

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (lowest reachable id) per row."""
        labelled = self._sketches.join(
            broadcast_if_small(self._labels()), "doc_id", "left"
        )
        return labelled.selectExpr(
            "doc_id", "n_shingles", "coalesce(label, doc_id) AS component_id"
        )

    def survivors(self) -> DataFrame:
        """Return the rows with the smallest id in each component, preserving all columns."""
        duplicates = broadcast_if_small(
            self._labels().filter("doc_id != label").select("doc_id")
        )
        wrapped = wrap_rows_in_struct(
            self.documents, doc_id=column(self.id_col, "long")
        )
        return wrapped.join(duplicates, "doc_id", "left_anti").select("row.*")

    def links(self) -> DataFrame:
        """Return pairs ``a`` < ``b`` for all similar distinct sets and for exact duplicates.

        Each set is represented by its smallest id, and ``is_copy`` pairs link its other ids to that
        one. Near-duplicate pairs grow quadratically, so prefer ``components`` for large groups.
        """
        members = self._members.withColumns(
            {"label": col("doc_id"), "is_core": lit(False)}
        )
        similar_pairs = self._join(self._all_tiles(members), every_link=True).distinct()
        return similar_pairs.withColumn("is_copy", lit(False)).union(
            self._copies().withColumn("is_copy", lit(True))
        )

    def _labels(self) -> DataFrame:
        """Return ``doc_id`` and its component ``label`` for documents with at least one link."""
        members = self._members
        # Split each large cell twice with different salts. The overlapping chunks connect its
        # near-duplicates in linear time.
        salted = members.withColumn(
            "first", explode(expr("sequence(1, least(chunks, 2))"))
        )
        chunk = pmod(xxhash64("first", "doc_id"), "chunks")
        both_sides = {"probes": lit(True), "is_indexed": lit(True)}
        tiles = salted.withColumns(
            {"second": chunk, "label": col("doc_id"), **both_sides}
        )
        labels = connected_components(self._copies().union(self._join(tiles)))
        labels = labels.toDF("doc_id", "label")
        split_members = members.filter("chunks > 1")
        if not split_members.count():
            return labels
        labels = checkpoint(labels)
        new_edges = self._join(
            self._all_tiles(_flag_largest_component(split_members, labels))
        )
        return connected_components(labels.toDF("a", "b").union(new_edges)).toDF(
            "doc_id", "label"
        )

    @cached_property
    def _ratio(self) -> Fraction:
        if self.n < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "n must be positive, and the threshold above 0 and at most 1"
            )
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @cached_property
    def _sketches(self) -> DataFrame:
        texts = select_id_and_text(self.documents, self.id_col, self.text_col)
        sketches = map_batches(
            texts, partial(shingles.sketch, self.n, self._ratio), _SKETCH_SCHEMA
        )
        return materialize(
            sketches.selectExpr(
                "*",
                "monotonically_increasing_id() AS row_no",
                "doc_id IS NOT NULL AND n_shingles > 0 AS can_link",
            ),
            "shingle-sketches",
        )

    @cached_property
    def _traced(self) -> DataFrame:
        """Linkable sketches, with the representative (``original``) of each duplicated set."""
        representatives = (
            self._sketches.filter("can_link")
            .groupBy("digest")
            .agg(
                F.min(struct("doc_id", "row_no")).alias("first"), count("*").alias("n")
            )
            .filter("n > 1")
            .selectExpr(
                "digest", "first.doc_id AS original", "first.row_no AS original_row"
            )
        )
        return join_lookup(self._sketches.filter("can_link"), representatives, "digest")

    def _copies(self) -> DataFrame:
        return self._traced.filter("original < doc_id").selectExpr(
            "original AS a", "doc_id AS b"
        )

    @cached_property
    def _cells(self) -> DataFrame:
        """Assignments of ``doc_id`` to ``cell``. Any two similar sets share at least one cell."""
        delegate_window = Window.partitionBy("signature", "delegate")
        shared = self._shared_signatures().select(
            "doc_id",
            "signature",
            col("signature").bitwiseAND(shingles.LEVEL_MASK).cast("int").alias("level"),
            *[
                F.max(name).over(delegate_window).alias(name)
                for name in ("sharers", "cell")
            ],
        )
        # Prefix filter: similar sets share at least this many signatures, and the rarest suffices.
        min_shared = expr(f"shiftleft(1, level - {shingles.SPARE_SHIFT})")
        doc_window = Window.partitionBy("doc_id", "level").orderBy(
            desc("sharers"), "signature"
        )
        ranked = shared.repartition("doc_id").withColumn(
            "rank", row_number().over(doc_window)
        )
        rare_signatures = ranked.filter(col("rank") >= min_shared)
        return checkpoint(rare_signatures.select("cell", "doc_id").distinct())

    def _shared_signatures(self) -> DataFrame:
        deduplicated = self._traced.filter("coalesce(row_no = original_row, true)")
        [(n_shingles,)] = self._sketches.agg(F.sum("n_shingles")).collect()
        estimated_signatures = int((n_shingles or 0) * (1 / self._ratio - 1))
        parallelism = self.documents.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(estimated_signatures // _SIGNATURES_PER_BUCKET, 4 * parallelism)
        # Sort so that a retried task builds the same batches and picks the same delegates.
        sorted_df = deduplicated.sortWithinPartitions("row_no").select(
            "doc_id", "signatures"
        )
        bucketed = map_batches(
            sorted_df, partial(shingles.deal_signatures, n_buckets), _BUCKETED_SCHEMA
        )
        return map_groups(
            bucketed, "bucket", shingles.shared_signatures, _SHARED_SIGNATURES_SCHEMA
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Shingle sets of the documents assigned to a cell. No other shingles are shuffled."""
        candidate_ids = broadcast_if_small(self._cells.select("doc_id").distinct())
        texts = select_id_and_text(self.documents, self.id_col, self.text_col)
        texts = texts.join(candidate_ids, "doc_id", "left_semi")
        sets = map_batches(
            texts, partial(shingles.whole_sets, self.n), _SHINGLE_SETS_SCHEMA
        )
        return materialize(sets.filter("n_shingles > 0").distinct(), "shingle-sets")

    @cached_property
    def _members(self) -> DataFrame:
        """Cell members with their ``load`` (fraction of a tile side) and the cell's chunk count."""
        load = greatest(col("n_shingles") / self.tile_shingles, lit(1 / self.tile_sets))
        loads = self._sets.groupBy("doc_id").agg(
            F.sum(least(load, lit(0.5))).alias("load")
        )
        members = checkpoint(self._cells.join(loads, "doc_id"))
        cell_sizes = members.groupBy("cell").agg(
            ceil(F.sum("load")).alias("chunks"), count("*").alias("n")
        )
        multi_member_cells = cell_sizes.filter("n > 1").drop("n")
        return join_lookup(members, multi_member_cells, "cell").filter(
            "chunks IS NOT NULL"
        )

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of chunks in a cell, skipping pairs of core chunks.

        Core chunks hold the members flagged ``is_core`` and are numbered last.
        """

        def count_chunks(is_core: bool) -> Column:
            return ceil(
                F.sum(when(col("is_core") == is_core, col("load")).otherwise(0))
            )

        chunk_counts = members.groupBy("cell").agg(
            count_chunks(False).alias("loose"), count_chunks(True).alias("core")
        )
        chunked = (
            join_lookup(members, chunk_counts, "cell")
            .filter("loose > 0")
            .selectExpr(
                "*",
                "IF(is_core, loose, 0) + pmod(xxhash64(doc_id), IF(is_core, core, loose)) AS own",
                "explode(sequence(0, loose + IF(is_core, 0, core) - 1)) AS other",
            )
        )
        return chunked.selectExpr(
            "*",
            "least(own, other) AS first",
            "greatest(own, other) AS second",
            "own <= other AS probes",
            "own >= other AS is_indexed",
        )

    def _join(self, tiles: DataFrame, every_link: bool = False) -> DataFrame:
        df = tiles.join(self._sets, "doc_id")
        df = df.select(*_TILE_KEYS, "probes", "is_indexed", "label", "shingles")
        sorted_df = df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
        return map_batches(
            sorted_df, partial(join_tiles, self._ratio, every_link), "a long, b long"
        )


def _flag_largest_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add component labels and flag each cell's largest component as ``is_core``.

    Core members are already connected, so they do not need to be compared with each other.
    """
    labelled = join_lookup(members, labels, "doc_id").withColumn(
        "label", coalesce("label", "doc_id")
    )
    sizes = labelled.groupBy("cell", "label").count()
    largest = sizes.groupBy("cell").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    flagged = join_lookup(labelled, largest, "cell").withColumn(
        "is_core", expr("label = largest")
    )
    return checkpoint(flagged)
