"""Streaming exact deduplication using only built-in Spark functions.

For each digest, the on-disk state store holds the count, the largest id, and the first document's
id and locator (file path and row index). State never expires, so duplicates are detected however
late they arrive, and the latest state row for a digest determines which document is kept. Text is
not stored in state. When a digest repeats, the texts are fetched by locator and compared byte by
byte. On a hash collision, the rows for that digest are regrouped by their full text.

Batches are partially aggregated by digest before the state update, which limits skew: even a text
that makes up a third of the corpus contributes only one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from posixpath import basename, dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    max_by,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lendloom.functions import sql
from lendloom.llm.columns import wrap_rows_in_struct, column, lower_ascii
from lendloom.runtime import (
    broadcast_if_small,
    join_lookup,
    materialize,
    session_settings,
    new_work_dir,
)
from lendloom.sources import files
from lendloom.streaming.base import StreamJob

_LEDGER_SCHEMA = """
    digest binary, doc_id long, file string, row_no long, sha256 string, n_seen long,
    keeper struct<doc_id long, place long>
"""
_ENTRY_COLUMNS = ("doc_id", "file", "row_no")
_GROUP_KEYS = ("digest", "collided", "variant")
_OUTDATED_STATE_MESSAGE = (
    "the stored state names no row to keep: run the stream again in a new folder"
)

# Executors open one state store per partition. Unless overridden in the session, the stores share
# a single memory limit and do not preallocate disk space.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True, kw_only=True)
class ExactDedup(StreamJob):
    """Deduplicates the Parquet files that land in ``source``. The files must be immutable.

    Texts are compared byte by byte at full length, after lowercasing A-Z if ``fold_case`` is set.
    Null text is treated as an empty string. Each duplicate group keeps the row with the largest id;
    null ids sort lowest, and exactly one row is kept on a tie. An empty source gives empty results.

    Lowering ``digest_bytes`` reduces the state size. If duplicate candidates span more than
    ``max_listed_files`` files, they are fetched with a full scan. Neither setting affects results.
    """

    source: str
    schema: StructType
    id_col: str = "doc_id"
    text_col: str = "text"
    fold_case: bool = True
    digest_bytes: int = 16
    bytes_per_batch: int = 1 << 40
    max_listed_files: int = 10_000

    @classmethod
    def of_table(cls, documents: DataFrame, **settings: object) -> ExactDedup:
        """Run a new stream over an entire DataFrame. A plain Parquet scan is read in place."""
        spark = documents.sparkSession
        work_dir = new_work_dir(spark, "exact-dedup")
        source = _scanned_path(documents)
        if source is None:
            documents.write.parquet(source := f"{work_dir}/source")
        dedup = cls(spark, work_dir, source=source, schema=documents.schema, **settings)
        dedup.start().awaitTermination()
        return dedup

    def start(self) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        source = self.source
        if files.is_file(self.spark, source):
            # The file source requires a directory or a glob, so express a single file as a glob.
            source = f"{dirname(source)}/{{{basename(source)}}}"
        reader = self.spark.readStream.schema(self.schema)
        source_df = reader.option("maxBytesPerTrigger", self.bytes_per_batch).parquet(
            source
        )
        # Both branches below reuse one shuffle, so each text is hashed once. Spark reuses the
        # exchange only if none of its columns keeps its source column name.
        incoming = (
            self._located(source_df)
            .selectExpr(
                "doc_id AS arrival", "file", "row_no", "sha2(content, 256) AS sha256"
            )
            .repartition("file", "row_no")
            .withColumnRenamed("arrival", "doc_id")
            .withColumn("digest", self._digest(col("sha256")))
        )
        entry = struct("batch_time", *_ENTRY_COLUMNS, "sha256")
        state = (
            incoming.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(F.min(entry).alias("first"), *_dedup_aggregates())
            .filter("n_seen > 1")
        )
        state_updates = state.select("digest", "first.*", "n_seen", "keeper").drop(
            "batch_time"
        )
        ledger = incoming.unionByName(state_updates, allowMissingColumns=True)
        defaults = {
            k: v
            for k, v in _STATE_STORE_CONF.items()
            if self.spark.conf.get(k, None) is None
        }
        with session_settings(self.spark, defaults):
            return self._start(
                ledger.writeStream.outputMode("update").foreachBatch(self._record)
            )

    def decisions(self) -> DataFrame:
        """Return each processed row's retained id, group size, kept flag, hash and locator."""
        ledger = self._ledger()
        ingested = ledger.filter("n_seen IS NULL").select(
            "digest", *_ENTRY_COLUMNS, "sha256", _locator_hash()
        )
        df = self._with_variants(ingested)
        # Counts only increase, so the highest count identifies the latest state row.
        latest_state = (
            ledger.filter("n_seen IS NOT NULL")
            .groupBy("digest", lit(False).alias("collided"), lit("").alias("variant"))
            .agg(
                F.max("n_seen").alias("n_seen"),
                max_by("keeper", "n_seen").alias("keeper"),
            )
        )
        by_text = (
            df.filter("collided")
            .groupBy(*_GROUP_KEYS)
            .agg(*_dedup_aggregates())
            .filter("n_seen > 1")
        )
        return join_lookup(
            df, latest_state.unionByName(by_text), *_GROUP_KEYS
        ).selectExpr(
            "doc_id",
            "IF(n_seen IS NULL, doc_id, keeper.doc_id) AS keep_id",
            "coalesce(n_seen, 1) AS group_size",
            f"n_seen IS NULL OR place = coalesce(keeper.place, raise_error('{_OUTDATED_STATE_MESSAGE}')) AS kept",
            "sha256 AS text_sha256",
            "file",
            "row_no",
        )

    def survivors(self) -> DataFrame:
        """Return the source rows with all columns, excluding the duplicates found so far."""
        source_df = self._read_source()
        duplicates = broadcast_if_small(
            self.decisions().filter("NOT kept").select("file", "row_no")
        )
        wrapped = wrap_rows_in_struct(source_df, **_locator_columns(source_df))
        return wrapped.join(duplicates, ["file", "row_no"], "left_anti").select("row.*")

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's input rows, state updates and colliding digests."""
        batches = self._series("batches")
        latest = batches.find_latest()
        if latest and latest.report()["batch_id"] == batch_id:
            # Already written before a crash. Still consume the batch to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with batches.publish() as release:
            ledger = release.write("ledger", batch)
            repeated = ledger.filter("n_seen IS NOT NULL").selectExpr(
                "digest", "true AS is_hit"
            )
            texts = self._fetch(
                join_lookup(ledger, repeated, "digest").filter("is_hit")
            )
            digest = self._digest(sha2("content", 256)).alias("digest")
            variant_counts = texts.select("content").distinct().groupBy(digest).count()
            observation = Observation()
            collisions = variant_counts.filter("count > 1").select("digest")
            release.write(
                "collisions", collisions.observe(observation, count("*").alias("n"))
            )
            release.write_report(
                {"batch_id": batch_id, "collisions": observation.get["n"]}
            )

    def _ledger(self) -> DataFrame:
        """Read all ingested rows (``n_seen`` is null) and state updates (``n_seen`` is set)."""
        paths = [
            release.location("ledger") for release in self._series("batches").complete()
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def _with_variants(self, df: DataFrame) -> DataFrame:
        """Add ``collided`` and ``variant``: the full text on a hash collision, otherwise empty."""
        releases = self._series("batches").complete()
        paths = [r.location("collisions") for r in releases if r.report()["collisions"]]
        if not paths:
            return df.withColumns({"variant": lit(""), "collided": lit(False)})
        collisions = (
            self.spark.read.parquet(*paths).distinct().withColumn("collided", lit(True))
        )
        locators = (
            join_lookup(df, collisions, "digest")
            .filter("collided")
            .select("file", "row_no")
        )
        texts = self._fetch(locators).join(locators, ["file", "row_no"], "left_semi")
        texts = texts.select("file", "row_no", col("content").alias("variant"))
        texts = materialize(texts, "colliding-texts")
        df = df.join(texts, ["file", "row_no"], "left")
        return df.withColumn("collided", col("variant").isNotNull()).fillna(
            "", "variant"
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the texts at the given locators, pruning unreferenced files where possible.

        The join key is a hash of the locator, so rare false positives are possible.
        """
        files_df = locators.select("file").distinct().limit(self.max_listed_files + 1)
        paths = [row.file for row in files_df.collect()]
        locator_hash = xxhash64("file", "row_no").alias("place")
        df = self._located(self._read_source())
        if len(paths) <= self.max_listed_files:
            df = df.filter(f"file IN ({sql.literals(paths)})" if paths else "false")
        return df.select("*", locator_hash).join(
            broadcast_if_small(locators.select(locator_hash)), "place", "left_semi"
        )

    def _read_source(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.source)

    def _located(self, df: DataFrame) -> DataFrame:
        text = coalesce(column(self.text_col, "string"), lit(""))
        return df.select(
            column(self.id_col, "long").alias("doc_id"),
            *[expr.alias(name) for name, expr in _locator_columns(df).items()],
            (lower_ascii(text) if self.fold_case else text).alias("content"),
        )

    def _digest(self, sha256: Column) -> Column:
        return unhex(substring(sha256, 1, 2 * self.digest_bytes))


def _locator_hash() -> Column:
    """Return the locator hash, the tie-breaker for rows with the same id and text."""
    return xxhash64("file", "row_no").alias("place")


def _dedup_aggregates() -> list[Column]:
    """Return aggregate expressions for a duplicate group's size and the row to keep."""
    return [
        count("*").alias("n_seen"),
        F.max(struct("doc_id", _locator_hash())).alias("keeper"),
    ]


def _locator_columns(source_df: DataFrame) -> dict[str, Column]:
    metadata = source_df.metadataColumn("_metadata")
    return {"file": metadata["file_path"], "row_no": metadata["row_index"]}


def _scanned_path(df: DataFrame) -> str | None:
    """Return the source file or directory if ``df`` is a plain, full Parquet scan, else None."""
    input_files = [unquote(name) for name in df.inputFiles()]
    if not input_files or not all(name.endswith(".parquet") for name in input_files):
        return None
    reader = df.sparkSession.read.schema(df.schema)
    path_variants = (input_files[0], input_files[0].removeprefix("file://"))
    candidates = (*path_variants, *map(dirname, path_variants))
    return next(
        (path for path in candidates if reader.parquet(path).sameSemantics(df)), None
    )
