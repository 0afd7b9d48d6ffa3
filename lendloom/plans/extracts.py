"""Queries that validate and ingest delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendloom.jobs import ingest
from lendloom.operators import deliveries
from lendloom.operators.deliveries import Delivery
from lendloom.plans.book import LoanBook
from lendloom.sources.releases import Release


def extract_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each delivered file's size and checksum against the sender's declared values."""
    book = LoanBook(spark, data_dir)
    release = ingest.verify_deliveries(*book.delivery(), book.output("verification"))
    return release.read("verification").drop("checked_at")


def extract_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's added and missing columns relative to the data contract."""
    book = LoanBook(spark, data_dir)
    headers = deliveries.headers(book.tables.read("extract_lines"))
    return deliveries.check_headers(headers, book.contract)


def extract_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that would fail a load, and quarantine them with their raw CSV text."""
    book = LoanBook(spark, data_dir)
    bad_records_df = deliveries.bad_records(
        Delivery.of(book.tables.read("extract_lines")), book.contract
    )
    return book.publish("bad_records", bad_records_df).drop("csv_text")


def extract_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from all its values and compare it with the contract type."""
    book = LoanBook(spark, data_dir)
    return deliveries.infer_types(
        Delivery.of(book.tables.read("extract_lines")), book.contract
    )


def extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid files into a typed table and return the main fields of each record."""
    book = LoanBook(spark, data_dir)
    return deliveries.count_filled(
        _load_deliveries(book).read("records"), book.contract.names
    ).select(
        *(
            "file_id",
            "line_no",
            "id",
            "issue_d",
            "term",
            "loan_status",
            "emp_title",
            "loan_desc",
        ),
        *("funded_amnt", "annual_inc", "open_acc", "n_filled"),
    )


def extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid files into the raw loans and return each loan with its change type."""
    book = LoanBook(spark, data_dir)
    merged_df = ingest.merge_deliveries(
        book.raw, _load_deliveries(book), book.output("raw")
    ).read("raw_loans")
    return merged_df.select(
        "id",
        "change_kind",
        "file_id",
        "loan_status",
        "issue_d",
        "funded_amnt",
        "total_rec_prncp",
    )


def _load_deliveries(book: LoanBook) -> Release:
    return ingest.load_deliveries(
        *book.delivery(), book.contract, book.output("deliveries")
    )
