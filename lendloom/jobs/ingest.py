"""Ingest incremental CSV deliveries: verify them, load valid files and merge into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from lendloom.operators import deliveries
from lendloom.operators.contract import ColumnContract
from lendloom.sources.releases import Release, Releases


def _build_verification_report(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    report = deliveries.verify(deliveries.measure_files(lines), manifest)
    return report.withColumn("checked_at", current_timestamp())


def verify_deliveries(lines: DataFrame, manifest: DataFrame, out: Releases) -> Release:
    """Publish ``verification`` with each file's size, checksum, status and check timestamp."""
    with out.publish() as release:
        release.write("verification", _build_verification_report(lines, manifest))
    return release


def load_deliveries(
    lines: DataFrame, manifest: DataFrame, contract: ColumnContract, out: Releases
) -> Release:
    """Publish typed ``records`` from valid files, and rejection reasons for the rest.

    Loading is all-or-nothing per file. The release also includes ``verification``,
    ``header_checks``, the quarantined ``bad_records`` and ``refused_files``.
    """
    delivery = deliveries.Delivery.of(lines)
    with out.publish() as release:
        validation_results = release.write_all(
            {
                "verification": _build_verification_report(delivery.lines, manifest),
                "header_checks": deliveries.check_headers(delivery.headers, contract),
                "bad_records": lambda: deliveries.bad_records(delivery, contract),
            }
        )
        rejected_files = release.write(
            "refused_files", deliveries.refusals(*validation_results.values())
        )
        accepted_files = manifest.select("file_id", "fetched_at").join(
            rejected_files, "file_id", "left_anti"
        )
        release.write(
            "records", deliveries.typed_records(delivery, accepted_files, contract)
        )
    return release


def merge_deliveries(
    raw_loans: DataFrame, delivery_release: Release, out: Releases
) -> Release:
    """Merge delivered records into ``raw_loans`` and publish it. The input may be a prior merge."""
    with out.publish() as release:
        release.write(
            "raw_loans",
            deliveries.merge_records(raw_loans, delivery_release.read("records")),
        )
    return release
