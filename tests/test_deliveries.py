"""Tests for ingesting line-based deliveries, using synthetic valid and corrupt files."""

import hashlib
from datetime import UTC, datetime

import pytest

from lendloom.jobs import ingest
from lendloom.operators.contract import ColumnContract, ReviewedColumn
from lendloom.runtime import create_small_df
from lendloom.sources.releases import Releases
from lendloom.sources.tables import SCHEMAS
from tests.support import assert_same_rows, collect_by_key

TYPES = {"id": "bigint", "note": "string", "amount": "double"}
CONTRACT = ColumnContract(
    tuple(ReviewedColumn(name, dtype, "DROP", "") for name, dtype in TYPES.items())
)
HEADER = "id,note,amount"
FILES = {
    1: [HEADER, '1,"a, ""b""\nc\\", 1.5e1 ', '2,"",', "2,é,2", ",no id,3"],
    2: ['"amount",id,note', "4,2, newer ", "5,9,new"],
    3: [HEADER, "3,fine,1", '3,"open,1', "3,x,1,1", "3.0,x,NaN", "3,x,NaN"],
    4: ["id,note,amount,id", "4,x,1,4"],
    5: ["id,Note,amount"],
    6: [HEADER, "6,cut short,1"],
    7: [HEADER, "7,altered,1"],
    8: [HEADER, "8,unlisted,1"],
}


def encode_lines(lines):
    return "".join(f"{line}\n" for line in lines).encode()


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        (file_id, line_no, text)
        for file_id in FILES
        for line_no, text in enumerate(FILES[file_id], start=1)
    ]
    headerless_row = (10, 2, "10,no header,1")
    return create_small_df(
        spark, [*reversed(rows), *rows[:3], headerless_row], SCHEMAS["extract_lines"]
    )


@pytest.fixture(scope="module")
def loaded(spark, lines):
    source_bytes = {
        file_id: encode_lines(file_lines)
        for file_id, file_lines in FILES.items()
        if file_id != 8
    }
    source_bytes |= {
        6: source_bytes[6] + b"more\n",
        7: source_bytes[7].swapcase(),
        9: b"never came\n",
    }
    manifest_rows = [
        (
            file_id,
            "",
            len(data),
            hashlib.sha256(data).hexdigest().upper(),
            None,
            datetime(2019, 5, file_id, tzinfo=UTC),
        )
        for file_id, data in source_bytes.items()
    ]
    manifest_df = create_small_df(spark, manifest_rows, SCHEMAS["extract_manifest"])
    return ingest.load_deliveries(
        lines, manifest_df, CONTRACT, Releases.scratch(spark, "test")
    )


def test_rejected_files_list_all_rejection_reasons(loaded):
    assert dict(loaded.read("refused_files").collect()) == {
        3: ["bad_number", "field_count", "open_quote"],
        4: ["changed_header"],
        5: ["changed_header"],
        6: ["size_mismatch"],
        7: ["checksum_mismatch"],
        8: ["unlisted"],
        9: ["absent"],
        10: ["changed_header", "unlisted"],
    }
    assert collect_by_key(loaded.read("header_checks"), "file_id")[5][1:] == (
        3,
        ["Note"],
        ["note"],
        False,
    )


def test_bad_records_are_quarantined_with_first_error(loaded):
    errors = [
        ("open_quote", None, None),
        ("field_count", 4, None),
        ("bad_number", 3, "id"),
        ("bad_number", 3, "amount"),
    ]
    expected = [
        (3, line_no, *error, FILES[3][line_no - 1])
        for line_no, error in enumerate(errors, start=3)
    ]
    assert_same_rows(loaded.read("bad_records").collect(), expected)


def test_valid_files_are_cast_by_header_name(loaded):
    assert_same_rows(
        loaded.read("records").select(*TYPES).collect(),
        [
            (1, 'a, "b"\nc\\', 15.0),
            (2, None, None),
            (2, "é", 2.0),
            (None, "no id", 3.0),
            (2, " newer ", 4.0),
            (9, "new", 5.0),
        ],
    )
