"""What wraps a kernel inside its task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import pyarrow as pa

from lendloom.llm.kernels.arrays import run_starts

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def then_release_memory(
    kernel: Kernel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Workers are reused, and each allocator would otherwise stay at its highest peak."""
    yield from kernel(batches)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def each_group(
    key: str, apply: Callable[[pa.Table], pa.Table], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply a function to each run of rows with the same integer ``key``."""
    parts = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*run_starts(batch[key].to_numpy()).tolist(), len(batch)]
        )
    )
    for _, group in groupby(parts, lambda part: part[key][0].as_py()):
        yield from apply(pa.Table.from_batches(group)).to_batches()
