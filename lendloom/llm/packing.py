"""Best-fit bin packing of documents into training sequences, with optimality certificates.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
partition is certified optimal when its sequence count meets a lower bound from dual feasible
functions. The remaining partitions are paired to exchange pieces and repacked. Packing uses only
lengths, so token ids are not shuffled until sequences are assembled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from lendloom.llm.columns import wrap_rows_in_struct, column, select_id_and_text
from lendloom.llm.kernels.bins import exchange, pack_partition
from lendloom.llm.kernels.tokens import cut_pieces
from lendloom.llm.workers import map_batches, map_groups
from lendloom.operators.distribution import Distribution
from lendloom.runtime import checkpoint, join_lookup, materialize

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKED_SCHEMA = (
    "row_no long, length long, partition long, bin long, offset long, lower_bound long"
)


def tokenize(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Token ids are stored as little-endian uint32. ``end_id`` is appended to each document, so a null
    or empty text yields only that id. Only documents longer than ``max_tokens`` are split, and only
    the first piece may be short. Duplicate rows are preserved, and empty input returns no pieces.
    The tokenizer definition is broadcast, so executors do not need access to the file.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = documents.sparkSession.sparkContext.broadcast(definition)
    texts = select_id_and_text(documents, id_col, text_col)
    return map_batches(
        texts, partial(cut_pieces, broadcast, max_tokens, end_id), _PIECES_SCHEMA
    )


@dataclass(frozen=True)
class PackingResult:
    """The result of ``pack``.

    ``placements`` contains each piece with its ``sequence_id`` and ``offset`` in that sequence.
    ``certificates`` contains ``n_sequences`` and its ``lower_bound`` for each ``partition``.
    """

    placements: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Assemble ``tokenize`` pieces into sequences with ``ids``, ``doc_ids`` and ``offsets``."""
        pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        return self.placements.groupBy("sequence_id").agg(
            aggregate(pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            pieces["doc_id"].alias("doc_ids"),
            pieces["offset"].alias("offsets"),
        )


def pack(
    pieces: DataFrame,
    max_tokens: int = 2048,
    length_col: str = "length",
    partition_size: int = 65_536,
    exchanges: int = 2,
) -> PackingResult:
    """Pack all rows of ``pieces`` contiguously into sequences of at most ``max_tokens``.

    Duplicate rows are preserved, and null lengths count as 0. Negative or oversized lengths raise
    ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are overwritten and all others
    are kept. Empty input returns an empty result.
    """
    length = coalesce(column(length_col, "long"), lit(0))
    numbered = wrap_rows_in_struct(
        pieces, length=length, row_no=monotonically_increasing_id()
    )
    persisted = materialize(numbered, "pieces")
    n_pieces, n_invalid = persisted.agg(
        count("*"), count_if(~col("length").between(0, max_tokens))
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid:,} pieces have a length outside 0 to {max_tokens}"
        )
    partition = pmod(xxhash64("row_no"), lit(max(-(-n_pieces // partition_size), 1)))
    partitioned = persisted.select("row_no", "length", partition.alias("partition"))
    packed = checkpoint(
        map_groups(
            partitioned,
            "partition",
            partial(pack_partition, max_tokens),
            _PACKED_SCHEMA,
        )
    )
    certified = []
    for iteration in range(exchanges):
        pairs = _pair_partitions(
            _build_certificates(packed).filter("n_sequences > lower_bound"), iteration
        )
        if pairs.count() < 2:
            break
        paired = join_lookup(packed, pairs, "partition")
        certified.append(paired.filter("pair IS NULL").drop("pair"))
        to_repack = paired.filter("pair IS NOT NULL")
        packed = checkpoint(
            map_groups(to_repack, "pair", partial(exchange, max_tokens), _PACKED_SCHEMA)
        )
    packed = reduce(DataFrame.unionByName, certified, packed)
    assignments = packed.selectExpr(
        "row_no", "shiftleft(partition, 32) + bin AS sequence_id", "offset"
    )
    row_col = col("row")
    for name in ("sequence_id", "offset"):
        row_col = row_col.withField(name, col(name))
    placements = (
        persisted.join(assignments, "row_no")
        .select(row_col.alias("row"))
        .select("row.*")
    )
    return PackingResult(placements, _build_certificates(packed))


def _build_certificates(packed: DataFrame) -> DataFrame:
    return packed.groupBy("partition").agg(
        (F.max("bin") + 1).alias("n_sequences"),
        F.max("lower_bound").alias("lower_bound"),
    )


def _pair_partitions(partitions: DataFrame, seed: int) -> DataFrame:
    """Assign each partition a ``pair`` id, using ``seed`` to vary the pairing between rounds."""
    hashed = partitions.selectExpr(
        "partition", f"xxhash64({seed}, partition) AS lot", "1 AS n"
    )
    ranked = Distribution(hashed, [], "lot").running_totals("n")
    return ranked.selectExpr("partition", "(n_through - 1) div 2 AS pair")
