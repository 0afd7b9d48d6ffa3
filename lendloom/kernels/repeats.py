"""Map-side deduplication of rows before a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def first_per_batch(
    key: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on ``key``, keeping the first row. The key must not be null."""
    for batch in batches:
        _, first_indices = np.unique(
            batch[key].to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(first_indices)
