"""Shingle sets and the signatures used as blocking keys to find similar sets.

A set's shingles are hashed into groups, and each signature is a hash of one group's contents. Two
sets that differ in ``h`` shingles differ in at most ``h`` groups. So if each emits its first
``h + e`` signatures in a global order, they have at least ``e`` in common (prefix filtering).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lendloom.llm.kernels.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    run_starts,
    mix64,
)
from lendloom.llm.kernels.words import (
    Words,
    ngram_hashes,
    slice_by_bytes,
    split_batches,
)

# At level k, a set has 2**k groups and e = 2**(k - SPARE_SHIFT). The level is stored in the
# signature's lowest bits.
SPARE_SHIFT = 3
LEVEL_MASK = 31
_MIN_LEVEL = 6

_BUCKETING_BATCH_BYTES = 3 << 20
_ENTRY_FIELDS = ("signature", "doc_id", "detour", "count")


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``n``-word shingles as sorted hashes.

    A non-empty text with fewer than ``n`` words produces a single shingle.
    """
    words = Words.between_spaces(texts)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, n)
    for start, end in pairwise(words.first.tolist()):
        if end - start < n:
            yield ngram_hashes(hashes[start:end], max(end - start, 1))
        else:
            sorted_ngrams = np.sort(ngrams[start : end - n + 1])
            yield sorted_ngrams[run_starts(sorted_ngrams)]


def signatures(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return prefix signatures for each level where the set can match one of at most its size."""
    size = len(shingles)
    numerator = threshold.numerator
    denominator = threshold.denominator
    if not size:
        return shingles
    max_diff = size * (denominator - numerator) // numerator
    max_diff_at_min_size = (
        -(-size * numerator // denominator) * (denominator - numerator) // numerator
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    prefixes = []
    for level in range(
        _required_level(max_diff_at_min_size), _required_level(max_diff) + 1
    ):
        lower_bounds = np.arange(1 << level, dtype=np.uint64) << (64 - level)
        offsets = np.append(np.searchsorted(shingles, lower_bounds), size)
        group_sums = sums[offsets[1:]] - sums[offsets[:-1]]
        sigs = (mix64(group_sums + lower_bounds) | LEVEL_MASK) - (LEVEL_MASK - level)
        # Sort larger groups first, as they are less likely to match by chance.
        order = np.lexsort((sigs, offsets[:-1] - offsets[1:]))
        prefix_length = min(max_diff, 3 << (level - 2)) + (1 << (level - SPARE_SHIFT))
        prefixes.append(sigs[order[:prefix_length]])
    return np.concatenate(prefixes)


def _required_level(max_diff: int) -> int:
    """Return the lowest level at which ``max_diff`` is at most 75% of the group count."""
    return max(_MIN_LEVEL, (4 * max_diff // 3).bit_length())


def sketch(
    n: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the size, digest and signatures of each text's shingle set."""
    for batch in split_batches(batches):
        sets = list(shingle_sets(batch["text"], n))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "signatures": [
                    signatures(shingles, threshold).tobytes() for shingles in sets
                ],
            }
        )


def whole_sets(n: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingle count and serialized shingle set."""
    for batch in split_batches(batches):
        sets = list(shingle_sets(batch["text"], n))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "shingles": [shingles.tobytes() for shingles in sets],
            }
        )


def min_hash_bands(
    n: int, bands: int, band_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield MinHash LSH band hashes for each text that contains words.

    Two sets collide in a band with probability Jaccard ** ``band_size``.
    """
    multipliers = mix64(np.arange(1, bands * band_size + 1, dtype=np.uint64)) | 1
    for batch in split_batches(batches):
        sets = list(shingle_sets(batch["text"], n))
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets)
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        keys = np.zeros((len(starts), bands), np.uint64)
        for i, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(hashes * multiplier, starts)
            keys[:, i % bands] = mix64(keys[:, i % bands] + min_hashes)
        band_hashes = list_array(
            keys.ravel().view(np.int64), bands * np.arange(len(starts) + 1)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].filter(sizes > 0), "bands": band_hashes}
        )


def deal_signatures(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack signatures into one row per bucket, which is far cheaper to shuffle than a row each.

    When sets in a batch share a signature, only one delegate goes to that signature's bucket,
    carrying their count. The rest are salted across buckets to avoid skew from hot signatures.
    ``detour`` is the document ID XOR its delegate's ID, which is nearly always 0 and compresses well.
    """
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["signatures"], _BUCKETING_BATCH_BYTES)
    )
    for chunk in chunks:
        chunk = chunk.sort_by("doc_id")
        packed = chunk["signatures"].to_pylist()
        sigs = np.frombuffer(b"".join(packed), np.int64)
        doc_ids = np.repeat(
            chunk["doc_id"].to_numpy(), [len(buf) // 8 for buf in packed]
        )
        order = np.argsort(sigs, kind="stable")
        sigs, doc_ids = sigs[order], doc_ids[order]
        starts = run_starts(sigs)
        doc_freqs = np.diff(starts, append=len(sigs))
        salts = doc_ids ^ np.repeat(doc_ids[starts], doc_freqs)
        counts = np.zeros_like(sigs)
        counts[starts] = doc_freqs
        bucket = (mix64((sigs ^ salts).view(np.uint64)) % buckets).astype(np.int64)
        order = np.argsort(bucket)
        starts = run_starts(bucket[order])
        offsets = 8 * np.append(starts, len(order))
        fields = [
            binary_array(field[order], offsets)
            for field in (sigs, doc_ids, salts, counts)
        ]
        yield pa.record_batch(
            [bucket[order[starts]], *fields], ["bucket", *_ENTRY_FIELDS]
        )


def shared_signatures(bucket: pa.Table) -> pa.Table:
    """Return the entries whose signature occurs in more than one set.

    For delegates, ``sharers`` is the number of sets with that signature and ``cell`` is their
    minimum delegate ID, which serves as their grouping key. Both are null for other entries.
    """
    sigs, doc_ids, salts, counts = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
        for name in _ENTRY_FIELDS
    )
    delegates = np.flatnonzero(counts)
    delegates = delegates[np.argsort(sigs[delegates])]
    starts = run_starts(sigs[delegates])
    lengths = np.diff(starts, append=len(delegates))
    doc_freqs = np.zeros_like(sigs)
    cells = np.zeros_like(sigs)
    doc_freqs[delegates] = np.repeat(
        np.add.reduceat(counts[delegates], starts), lengths
    )
    cells[delegates] = np.repeat(
        np.minimum.reduceat(doc_ids[delegates], starts), lengths
    )
    shared_idx = np.flatnonzero(doc_freqs != 1)
    is_non_delegate = counts[shared_idx] == 0
    return pa.table(
        {
            "signature": sigs[shared_idx],
            "doc_id": doc_ids[shared_idx],
            "delegate": doc_ids[shared_idx] ^ salts[shared_idx],
            "sharers": pa.array(doc_freqs[shared_idx], mask=is_non_delegate),
            "cell": pa.array(cells[shared_idx], mask=is_non_delegate),
        }
    )
