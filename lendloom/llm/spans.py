"""Column expressions for span arrays: ``kind`` plus 0-based ``start``/``end`` character offsets.

All run in roughly linear time in the text length, so they scale to a million matches per text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    exists,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers, doubling the stride each step."""

    def scan(initial: Column) -> Column:
        def scan_step(acc: Column, step: Column) -> Column:
            def combine_with_previous(value: Column, idx: Column) -> Column:
                previous = get(acc, idx - call_function("shiftleft", lit(1), step))
                return combine(value, coalesce(previous, lit(0)))

            return transform(acc, combine_with_previous)

        steps = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(steps, initial, scan_step)

    return bind(values, scan)


def matches(
    text: Column, pattern: str, kind: str, only: Callable[[Column], Column] = isnotnull
) -> Column:
    """Return spans of the leftmost non-overlapping matches whose ``value`` satisfies ``only``.

    Spark returns matches without offsets, so these are computed as a cumulative sum of match and
    gap lengths. A text with no qualifying match is scanned only once.
    """

    def locate_matches(values: Column) -> Column:
        def build_spans(ends: Column) -> Column:
            def build_span(value: Column, idx: Column) -> Column:
                return struct(
                    lit(kind).alias("kind"),
                    (ends[idx] - length(value)).alias("start"),
                    ends[idx].alias("end"),
                    value.alias("value"),
                )

            return F.filter(
                transform(values, build_span), lambda span: only(span["value"])
            )

        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        spans = bind(prefix_scan(lengths, lambda a, b: a + b), build_spans)
        return when(exists(values, lambda value: only(value)), spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def drop_overlapping(spans: Column, other_spans: Column) -> Column:
    """Drop ``spans`` that overlap any of ``other_spans``. ``spans`` must be mutually disjoint."""

    def tag_spans(span_array: Column, is_own: bool) -> Column:
        def tag_span(span: Column) -> Column:
            return struct(
                span["start"].alias("start"),
                lit(is_own).alias("is_own"),
                span.alias("span"),
            )

        return transform(span_array, tag_span)

    def sweep(sorted_spans: Column) -> Column:
        def filter_disjoint(running_max_ends: Column) -> Column:
            def should_keep(item: Column, idx: Column) -> Column:
                end = item["span"]["end"]
                after_prev = (
                    coalesce(get(running_max_ends, idx - 1), lit(0)) <= item["start"]
                )
                before_next = end <= coalesce(get(sorted_spans, idx + 1)["start"], end)
                return item["is_own"] & after_prev & before_next

            return F.filter(sorted_spans, should_keep)["span"]

        return bind(prefix_scan(sorted_spans["span"]["end"], greatest), filter_disjoint)

    return bind(
        sort_array(concat(tag_spans(other_spans, False), tag_spans(spans, True))), sweep
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def summary_columns(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return counts and a digest for ``kinds``, plus all spans, without exposing matched values."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*selected_kinds))

    return [
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
