"""Load a CSV extract with schema inference."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, size, when

from lendloom.errors import ContractError, IntegrityError
from lendloom.functions import sql
from lendloom.operators.deliveries import narrowest_types
from lendloom.runtime import collect_bounded, materialize, create_small_df
from lendloom.sources import csv_extract
from lendloom.sources.csv_records import plainly_fits, record_fields
from lendloom.sources.releases import Release, Releases

# Ordered from narrowest to widest. None represents an all-null column.
_TYPE_WIDENING_ORDER = (None, "bigint", "double", "string")


def load_with_inferred_schema(extract: str, out: Releases) -> Release:
    """Publish the ``records`` table, casting each column to the narrowest type that fits all values.

    The report lists the inferred ``types``. Empty fields, quoted or not, become null. Records with
    an unclosed quote or the wrong field count are written to ``bad_records``; if there are any,
    ``IntegrityError`` is raised and nothing is published.

    Types are first inferred from a small sample. Records that pass a fast check against those types
    are well-formed and cannot widen the schema, so only the rest are checked field by field.
    """
    header, records = csv_extract.open_extract(out.spark, extract)
    if duplicate_columns := [
        name for name, n in Counter(map(str.lower, header)).items() if n > 1
    ]:
        raise ContractError(f"the header repeats {', '.join(duplicate_columns)}")
    is_sample = col("is_probe")
    sample_records = _parse_records(records.filter(is_sample), len(header))
    sample_types = _infer_types(sample_records.filter("reason IS NULL"), len(header))
    passes_fast_check = ~col("is_open") & plainly_fits(col("record"), sample_types)
    slow_path_records = _parse_records(
        records.filter(~is_sample & ~passes_fast_check), len(header)
    )
    parsed = sample_records.union(slow_path_records)
    with out.publish() as release:
        bad_records = release.write(
            "bad_records", parsed.filter("reason IS NOT NULL").drop("fields")
        )
        if n_bad := bad_records.count():
            raise IntegrityError(
                f"{n_bad:,} bad records; see {release.location('bad_records')}"
            )
        type_pairs = zip(
            sample_types, _infer_types(slow_path_records, len(header)), strict=True
        )
        widened_types = [
            max(pair, key=_TYPE_WIDENING_ORDER.index) for pair in type_pairs
        ]
        column_types = {
            name: dtype or "string"
            for name, dtype in zip(header, widened_types, strict=True)
        }
        cast_exprs = [
            f"CAST(nullif(fields[{position}], '') AS {dtype}) AS {sql.name(name)}"
            for position, (name, dtype) in enumerate(column_types.items())
        ]
        fields = records.select(record_fields(col("record")).alias("fields"))
        release.write("records", fields.selectExpr(*cast_exprs))
        release.write_report({"types": column_types})
    return release


def _parse_records(records: DataFrame, n_columns: int) -> DataFrame:
    """Split records into ``fields``. Malformed records get a ``reason`` and keep their raw text."""
    fields = when(~col("is_open"), record_fields(col("record")))
    has_wrong_field_count = size("fields") != n_columns
    reason = when(col("is_open"), "open_quote").when(
        has_wrong_field_count, "field_count"
    )
    parsed = records.withColumn("fields", fields).withColumn("reason", reason)
    parsed = parsed.selectExpr(
        "file", "fields", "reason", "nvl2(reason, record, NULL) AS record"
    )
    return materialize(parsed, "csv-fields")


def _infer_types(parsed: DataFrame, n_columns: int) -> list[str | None]:
    """Return each column's narrowest type, or None for a column with no values."""
    values = parsed.selectExpr("posexplode(fields) AS (position, field)")
    inferred = narrowest_types(values, "position").filter("n_values > 0")
    type_rows = collect_bounded(
        inferred["position", "inferred_type"], n_columns, "inferred types"
    )
    return list(map(dict(type_rows).get, range(n_columns)))


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column: type, row and non-null counts, and min/max or total string length.

    Numbers and string lengths are unpivoted in one scan, so a few aggregates cover all columns.
    """
    measure_exprs = [
        (
            f"double(length({sql.name(name)}))"
            if dtype == "string"
            else f"double({sql.name(name)})"
        )
        for name, dtype in df.dtypes
    ]
    unpivoted = df.selectExpr(
        f"array({', '.join(measure_exprs)}) AS measures"
    ).selectExpr("posexplode_outer(measures) AS (position, measure)")
    column_stats = unpivoted.groupBy("position").agg(
        count("*").alias("n_rows"),
        count("measure").alias("n_values"),
        F.min("measure").alias("low"),
        F.max("measure").alias("high"),
        F.sum("measure").alias("total"),
    )
    column_metadata = create_small_df(
        df.sparkSession,
        [(position, *column) for position, column in enumerate(df.dtypes)],
        "position int, column_name string, inferred_type string",
    )
    return column_metadata.join(broadcast(column_stats), "position", "left").selectExpr(
        "column_name",
        "inferred_type",
        "zeroifnull(n_rows) AS n_rows",
        "zeroifnull(n_values) AS n_values",
        "IF(inferred_type = 'string', NULL, low) AS min_number",
        "IF(inferred_type = 'string', NULL, high) AS max_number",
        "IF(inferred_type = 'string', bigint(zeroifnull(total)), NULL) AS n_chars",
    )
