"""Vectorized word splitting on UTF-8 byte buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendloom.llm.kernels.arrays import binary_array, run_starts, mix64

SLICE_BYTES = 1 << 20

# Hashing is vectorized in 8-byte blocks up to this word length; longer words are hashed one by one.
_SHORT_WORD_BYTES = 64


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` of text each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts(np.cumsum(lengths, dtype=np.int64) // target_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[s]
        for batch in batches
        for s in slice_by_bytes(batch["text"], target_bytes)
    )


def utf8_buffers(
    texts: pa.Array, terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers, with ``terminator`` appended to each text."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", terminator
    )
    _, offset_buffer, data = terminated.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


class Words:
    """Word spans for a batch of texts. Text ``i`` contains words ``first[i]:first[i + 1]``."""

    def __init__(
        self, texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        self.data, self.bounds = utf8_buffers(texts, "\n")
        self._edges = np.flatnonzero(np.diff(is_word_byte(self.data), prepend=False))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Lowercase ASCII letters and split on ASCII whitespace."""
        return cls(pc.ascii_lower(texts), lambda data: ~is_space(data))

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> Words:
        """Lowercase the texts and extract runs of letters and digits in any script."""
        return cls(pc.utf8_lower(texts), _is_letter_or_digit)

    def strings(self) -> pa.Array:
        words_and_gaps = binary_array(self.data, np.append(self._edges, len(self.data)))
        return words_and_gaps.take(np.arange(0, len(self._edges), 2)).view(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_blocks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return uint64_windows[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = mix64(read_blocks(self.starts, lengths)) + lengths.astype(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            blocks = read_blocks(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ blocks)
            pending = pending[lengths[pending] > offset + 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in ``data`` to code point offsets within the given texts."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        start = self.bounds[text_indices]
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, start
        )
        return positions - start - skipped


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive word hashes."""
    count = max(len(word_hashes) - n + 1, 0)
    hashes = mix64(word_hashes[:count])
    for shift in range(1, n):
        hashes = mix64(hashes + word_hashes[shift : shift + count])
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - 0x09 < 5)


def is_ascii_alphanumeric(data: np.ndarray) -> np.ndarray:
    return ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumerics and all non-ASCII except Latin-1, general and CJK punctuation."""
    mask = is_ascii_alphanumeric(data) | (data >= 0x80)
    latin = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data - 0xE2 < 2)
    three_byte = three_byte[
        data[three_byte + 1] <= np.where(data[three_byte] == 0xE2, 0x81, 0x80)
    ]
    mask[
        np.concatenate([latin, latin + 1, three_byte, three_byte + 1, three_byte + 2])
    ] = False
    return mask
