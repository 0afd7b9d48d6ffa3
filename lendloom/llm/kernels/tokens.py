"""Texts as token ids, cut into pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer, pre_tokenizers

from lendloom.llm.kernels.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from lendloom.llm.kernels.words import (
    is_ascii_alphanumeric,
    split_batches,
    utf8_buffers,
)

_SLICE_BYTES = 3 << 20
_REMEMBERED_BYTES = 8 << 20
_FRAGMENTS_PER_CALL = 1024


class Encoder:
    """Gives the ids that the tokenizer gives, with the names of special tokens as ordinary text.

    No token of a byte-level tokenizer reaches across a word boundary, and a corpus repeats its
    words. So such a tokenizer is asked only about the fragments that it has not met lately.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        self._works_by_fragment = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))
        self._token_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between the texts."""
        if not self._works_by_fragment:
            whole = texts.fill_null("").to_pylist()
            encoded = self._tokenizer.encode_batch_fast(whole, add_special_tokens=False)
            ids = np.fromiter(
                chain.from_iterable(each.ids for each in encoded), np.uint32
            )
            return ids, lengths_to_offsets([len(each) for each in encoded])
        if self._known.nbytes > _REMEMBERED_BYTES:
            # What came first is what comes most often.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        data, bounds = utf8_buffers(texts)
        cuts = _fragment_bounds(data, bounds)
        coded = binary_array(data, cuts).dictionary_encode()
        places = self._learn(coded.dictionary)
        ids = self._known_ids.take(places[coded.indices.to_numpy()])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, bounds)],
        )

    def _learn(self, fragments: pa.Array) -> np.ndarray:
        """Where each of these distinct fragments is among the known, once new ones are added."""
        recurring = pc.index_in(self._known, fragments).fill_null(-1).to_numpy()
        places = np.full(len(fragments), -1)
        places[recurring[recurring >= 0]] = np.flatnonzero(recurring >= 0)
        new = fragments.filter(places < 0)
        places[places < 0] = len(self._known) + np.arange(len(new))
        self._known = pa.concat_arrays([self._known, new])
        self._known_ids = pa.concat_arrays([self._known_ids, self._look_up(new)])
        return places

    def _look_up(self, fragments: pa.Array) -> pa.Array:
        """The ids of each fragment. They come back in one run, which their lengths divide."""
        found = [np.zeros(0, np.uint32)]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            some = fragments[start : start + _FRAGMENTS_PER_CALL].view(pa.string())
            [encoded] = self._tokenizer.encode_batch_fast(
                [some.to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            found.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(found)
        for token in np.unique(ids[self._token_bytes[ids] == 0]).tolist():
            self._token_bytes[token] = len(self._tokenizer.id_to_token(token))
        _, bounds = utf8_buffers(fragments)
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        )


def _fragment_bounds(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The places where cutting changes no token on either side, the texts' own bounds included."""
    # Every white space character beyond ASCII starts with one of the four bytes left out here.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    # A text's first character does not follow the last one of the text before it.
    is_visible[bounds[bounds < len(data)]] = False
    is_line_feed = data == ord("\n")
    ends_word = is_line_feed | (data == ord(".")) | (data == ord(","))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[:-2] = ((data == ord(" ")) | is_line_feed)[:-1] & is_visible[1:]
    is_cut[1:-1] |= is_line_feed[:-1] & is_visible[1:]
    is_cut[1:-1] |= is_ascii_alphanumeric(data[:-1]) & ends_word[1:]
    is_cut[bounds] = True
    return np.flatnonzero(is_cut)


def cut_pieces(
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Close each text's ids with ``end_id``, and cut them so that only the first piece is short."""
    encoder = None
    for batch in split_batches(batches, _SLICE_BYTES):
        encoder = encoder or Encoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        sizes = np.diff(offsets).astype(np.int64) + 1
        counts = -(-sizes // max_tokens)
        row = np.repeat(np.arange(len(batch)), counts)
        piece = concat_ranges(np.zeros_like(counts), counts)
        end = sizes[row] - (counts[row] - 1 - piece) * max_tokens
        start = np.maximum(end - max_tokens, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": binary_array(ids, 4 * lengths_to_offsets(end - start)),
            }
        )
