"""Find the ordinary (non-identifier) words that fill context patterns such as ``me at _``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from lendloom.llm.kernels.arrays import mix64
from lendloom.llm.kernels.words import Words, is_space, split_batches

# Size, in 64-bit words, of the bitmap that tasks use to prefilter contexts before counting.
BITMAP_WORDS = 1 << 18


def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``key`` column that joins each ``pattern`` to the output of ``ordinary_fillers``."""
    for batch in batches:
        tokens = []
        for pattern in batch["pattern"].to_pylist():
            left, _, right = pattern.partition("_")
            tokens += ["", "", *left.split(" ")[:-1], right][-3:]
        words = Words.between_spaces(pa.array(tokens, pa.string()))
        hashes = np.zeros(len(tokens), np.uint64)
        hashes[np.diff(words.first) > 0] = words.hashes()
        left2, left1, right1 = hashes.reshape(-1, 3).T
        yield batch.append_column(
            "key", pa.array(_context_hash(left2, left1, right1).view(np.int64))
        )


def ordinary_fillers(
    bitmap: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct (``key``, ``filler``) hash pairs for contexts in the bitmap."""
    for batch in split_batches(batches):
        hashes = _ordinary_word_hashes(batch["text"])
        positions = np.flatnonzero(hashes)
        left2 = hashes[positions - 2]
        left1 = hashes[positions - 1]
        right1 = hashes[positions + 1]
        padding = np.zeros(1, np.uint64)
        keys = np.concatenate(
            [
                _context_hash(left2, left1, padding),
                _context_hash(padding, left1, padding),
                _context_hash(padding, left1, right1),
            ]
        )
        is_context = np.concatenate(
            [(left2 != 0) & (left1 != 0), left1 != 0, right1 != 0]
        )
        bits = bitmap.value[(keys >> 6) & (BITMAP_WORDS - 1)] >> (keys & 63)
        mask = is_context & (bits & 1 == 1)
        columns = [
            column[mask].view(np.int64)
            for column in (keys, np.tile(hashes[positions], 3))
        ]
        names = ["key", "filler"]
        distinct_pairs = (
            pa.table(columns, names).group_by(names, use_threads=False).aggregate([])
        )
        yield from distinct_pairs.to_batches()


def _ordinary_word_hashes(texts: pa.Array) -> np.ndarray:
    """Return word hashes, with 0 at text boundaries and for words attached to a digit or an @."""
    words = Words.without_punctuation(texts)
    data, hashes = words.data, words.hashes()
    spaces = np.flatnonzero(is_space(data))
    identifier_idx = np.searchsorted(
        spaces, np.flatnonzero((data - ord("0") < 10) | (data == ord("@")))
    )
    is_identifier = np.zeros(len(spaces), bool)
    is_identifier[identifier_idx] = True
    hashes[is_identifier[np.searchsorted(spaces, words.starts)]] = 0
    return np.insert(hashes, words.first, 0)


def _context_hash(
    left2: np.ndarray, left1: np.ndarray, right1: np.ndarray
) -> np.ndarray:
    return mix64(mix64(left2) + left1) + right1
