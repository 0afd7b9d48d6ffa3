"""Tests for releases, keyed tables, the run log, model persistence and CSV extracts."""

import csv
import gzip
import hashlib
import math
import random
from dataclasses import replace

import pytest

from lendloom.errors import IntegrityError, MissingInputError, SizeLimitError
from lendloom.functions.scoring import PointsScale
from lendloom.jobs import infer
from lendloom.runtime import (
    BROADCAST_BYTES_SETTING,
    collect_bounded,
    fits_broadcast,
    join_lookup,
    session_settings,
    create_small_df,
    new_work_dir,
)
from lendloom.sources.files import write_text
from lendloom.sources.keyed_table import KeyedTable
from lendloom.sources.model_store import load_model, save_model
from lendloom.sources.tables import Tables
from tests.made_up import COLUMNS
from tests.support import assert_same_rows

HEADER = ",".join(COLUMNS)
EMPTY_FIELDS = "," * (len(COLUMNS) - 1)


def test_failed_release_is_not_visible_to_readers(spark, out):
    with pytest.raises(MissingInputError):
        out.latest()
    with out.publish() as first:
        first.write("numbers", spark.range(3))
    with pytest.raises(RuntimeError), out.publish() as failed:
        failed.write("numbers", spark.range(5))
        raise RuntimeError("stopped between two tables")
    assert out.latest().read("numbers").count() == 3
    with out.publish() as third:
        third.write_report({"n": 1})
    assert list(out.complete()) == [third, first] and out.latest().report() == {"n": 1}


def test_empty_partitioned_table_preserves_columns(spark, out):
    with out.publish() as release:
        release.write(
            "none", spark.range(0).selectExpr("id", "1 AS part"), partition_by=["part"]
        )
    assert release.read("none").columns == ["id", "part"]


def test_work_dir_is_under_checkpoint_dir(spark):
    assert new_work_dir(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(SizeLimitError, match="numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


@pytest.mark.parametrize("merge_at", [2, 3])
def test_upsert_keeps_latest_row_per_key(spark, out, merge_at):
    table = KeyedTable(out, "k", "k int, v string", merge_at)
    expected = {}
    assert table.read().isEmpty()
    for batch in ({1: "a", 2: "b"}, {2: "c"}, {2: None, 3: "d"}, {}, {1: "e"}):
        table.upsert(create_small_df(spark, batch.items(), table.schema))
        expected |= batch
        assert_same_rows(table.read().collect(), expected.items())


def test_small_upserts_never_rewrite_a_large_table(spark, out):
    table = KeyedTable(out, "k", "k bigint, v bigint", merge_at=3)
    for version, size in enumerate([1_000, 1, 1, 1, 1, 1]):
        table.upsert(
            spark.range(0, size, 1, 1).selectExpr("id AS k", f"{version}L AS v")
        )
    assert [r.read("merged").count() for r in out.complete() if r.has("merged")] == [
        1,
        1,
    ]
    assert tuple(table.read().selectExpr("count(*)", "sum(v)").first()) == (1_000, 5)


def test_latest_returns_most_recent_of_many_releases(out):
    for version in range(1, 35):
        with out.publish() as release:
            assert release.name.startswith(f"release-{version:09d}")
        assert out.latest() == release


def test_legacy_unindexed_releases_are_discovered(out):
    for name in (
        "release-000001-a/_COMPLETE",
        "release-000002-b/_COMPLETE",
        "release-000003-c/x",
    ):
        write_text(out.spark, f"{out.path}/{name}", "")
    assert out.latest().name == "release-000002-b"
    with out.publish() as new_release:
        assert out.latest().name == "release-000002-b"
    names = [release.name for release in out.complete()]
    assert names == [new_release.name, "release-000002-b", "release-000001-a"]


def test_wide_rows_over_byte_threshold_are_not_broadcast(spark):
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        expressions = ("'x'", "repeat('x', 999)", "array(repeat('x', 999))")
        assert [
            fits_broadcast(spark.range(2).selectExpr(expr)) for expr in expressions
        ] == [True, False, False]


def test_join_lookup_preserves_all_rows_with_skewed_key(spark, at_any_size):
    skewed_df = spark.range(300).selectExpr(
        "id", "IF(id < 200, 0, nullif(id, 299)) AS k"
    )
    actual = join_lookup(
        skewed_df, spark.range(250).selectExpr("id AS k", "-id AS v"), "k"
    ).select("id", "v")
    assert sorted(actual.collect()) == [
        (n, 0 if n < 200 else -n if n < 250 else None) for n in range(300)
    ]


def test_model_save_load_round_trip(spark, book, tmp_path):
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="no model in"):
        load_model(tables)
    rescaled = replace(book.model.scorecard, scale=PointsScale(500.0, 20.0, 40.0))
    model = replace(book.model, scorecard=rescaled)
    save_model(model, tables)
    assert load_model(tables) == model


@pytest.fixture(params=["a task per file", "many tasks per file"])
def any_file_size(request, spark):
    max_partition_bytes = "9000" if request.param == "many tasks per file" else "1g"
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": max_partition_bytes}
    ):
        yield


def test_schema_inference_covers_all_values_in_all_files(out, tmp_path):
    (tmp_path / "1.csv").write_text('n,x,a.b,none\r\n 1 ,2,3,\r\n-4,5," é,""\n",""\r\n')
    (tmp_path / "2.csv").write_text("n,x,a.b,none\n,1e3,,\n\n")
    table = infer.load_with_inferred_schema(f"{tmp_path}/*.csv", out).read("records")
    expected = [
        (1, 2.0, "3", None),
        (-4, 5.0, ' é,"\n', None),
        (None, 1000.0, None, None),
    ]
    assert_same_rows(table.collect(), expected)
    assert_same_rows(
        infer.describe_columns(table).collect(),
        [
            ("n", "bigint", 3, 2, -4.0, 1.0, None),
            ("x", "double", 3, 3, 2.0, 1000.0, None),
            ("a.b", "string", 3, 2, None, None, 6),
            ("none", "string", 3, 0, None, None, 0),
        ],
    )


def test_inferred_schema_load_reports_all_bad_records_without_publishing(
    spark, out, tmp_path
):
    # Intentionally malformed CSV file.
    (tmp_path / "1.csv").write_text('a,b\n1,2\n1,2,3\n4\n5,"never closed\n6,7\n')
    with pytest.raises(IntegrityError, match="3 bad records") as exc_info:
        infer.load_with_inferred_schema(f"{tmp_path}/1.csv", out)
    bad_records = spark.read.parquet(str(exc_info.value).split("see ")[1]).select(
        "record", "reason"
    )
    expected = [
        ("1,2,3", "field_count"),
        ("4", "field_count"),
        ('5,"never closed', "open_quote"),
    ]
    assert sorted(bad_records.collect()) == expected and out.find_latest() is None


def test_schema_inference_detects_all_types_from_subset_of_records(
    out, tmp_path, monkeypatch
):
    edge_cases = [
        "1.5,1,1,,1",
        "1,x,1,,1",
        f"1,1,{2**63},,1",
        "1,1,1,7,1",
        '1,1,1,," +1"',
    ]
    lines = ["a,b,c,d,e", *(f"{n},{n}.5,{n},,-{n}" for n in range(5_000)), *edge_cases]
    (tmp_path / "1.csv").write_text("\n".join(lines))
    inspected_counts = []
    original_narrowest_types = infer.narrowest_types

    def spy_narrowest_types(fields, by):
        inspected_counts.append(fields.count())
        return original_narrowest_types(fields, by)

    monkeypatch.setattr(infer, "narrowest_types", spy_narrowest_types)
    table = infer.load_with_inferred_schema(f"{tmp_path}/1.csv", out).read("records")
    assert [dtype for _, dtype in table.dtypes] == [
        "double",
        "string",
        "double",
        "bigint",
        "bigint",
    ]
    assert table.count() == 5_005 and sum(inspected_counts) < 2_500


# Synthetic extracts covering blank and duplicate records, header-only files and unusual headers.
@pytest.mark.parametrize(
    ("text", "types", "rows"),
    [
        ("a,b\n", {"a": "string", "b": "string"}, []),
        ("a\n1\n\n1\r\r\n", {"a": "bigint"}, [(1,), (None,), (1,)]),
        (
            '"a\nb",c\n1,"x\ny"\n,\n\n1,"x\ny"\n',
            {"a\nb": "bigint", "c": "string"},
            [(1, "x\ny"), (None, None), (1, "x\ny")],
        ),
    ],
)
def test_inferred_schema_load_preserves_blank_and_duplicate_records(
    out, tmp_path, text, types, rows
):
    (tmp_path / "1.csv").write_text(text)
    table = infer.load_with_inferred_schema(f"{tmp_path}/1.csv", out).read("records")
    assert dict(table.dtypes) == types
    assert_same_rows(table.collect(), rows)
    column_stats = infer.describe_columns(table).collect()
    assert [row.n_rows for row in column_stats] == [len(rows)] * len(types)
