"""Map-side counts of numeric values, so Spark aggregates partial counts instead of raw values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

COUNTS_SCHEMA = "position int, value double, n bigint, n_bad bigint"

# Approximate number of cells (rows x columns) that a task buffers at a time.
_CELLS_PER_BLOCK = 1 << 23


def count_numbers(
    start: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count rows and defaults per distinct value of each feature column, one block at a time.

    Column positions are numbered from ``start``. The last column must be the label.
    """
    for block in _blocks(batches):
        *columns, label = block.columns
        for position, column in enumerate(columns, start):
            groups = pa.table({"value": column, "y": label}).group_by(
                "value", use_threads=False
            )
            counts = groups.aggregate([([], "count_all"), ("y", "sum")])
            output_columns = {
                "position": np.full(len(counts), position, np.int32),
                "value": counts["value"],
                "n": counts["count_all"],
                "n_bad": counts["y_sum"],
            }
            yield from pa.table(output_columns).to_batches()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += batch.num_rows * batch.num_columns
        if n_cells >= _CELLS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
