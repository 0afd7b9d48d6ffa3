"""Sentence segmentation, cue extraction and noisy-OR scoring. A cue is a word or stem feature."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendloom.llm.kernels.arrays import list_array, run_starts
from lendloom.llm.kernels.words import Words, is_space, slice_by_bytes, split_batches

# Pre-aggregating over larger batches leaves fewer rows to shuffle.
_COUNT_BATCH_BYTES = 3 << 20

STEM_LENGTHS = (5, 6, 7)


def word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (e.g. ``idiot*``; null for short words)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        long_words = pc.if_else(pc.greater(lengths, length), words, None)
        yield pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(long_words, 0, length), "", "*"
        )


class Sentences:
    """Sentence boundaries for an array of texts, excluding sentences with no words.

    A sentence ends at a newline, or at ``.``, ``?`` or ``!`` followed by whitespace.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words.without_punctuation(texts)
        data = words.data
        punct_ends = (
            np.flatnonzero((data == ord(".")) | (data == ord("!")) | (data == ord("?")))
            + 1
        )
        breaks = np.concatenate(
            [punct_ends[is_space(data[punct_ends])], np.flatnonzero(data == ord("\n"))]
        )
        breaks.sort()
        word_offsets = np.concatenate([[0], np.searchsorted(words.starts, breaks)])
        has_words = np.diff(word_offsets) > 0
        self.first_word = word_offsets[:-1][has_words]
        self.ends = breaks[has_words]
        self.text = words.text_of(self.first_word)

    def find(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence and cue indices of every match in ``cues``, sorted by sentence."""
        encoded_words = self.words.strings().dictionary_encode()
        positions = []
        matched_cues = []
        for form in word_forms(encoded_words.dictionary):
            cue_idx = (
                pc.index_in(form, cues)
                .fill_null(-1)
                .to_numpy()[encoded_words.indices.to_numpy()]
            )
            positions.append(np.flatnonzero(cue_idx >= 0))
            matched_cues.append(cue_idx[positions[-1]])
        sentence_idx = (
            np.searchsorted(self.first_word, np.concatenate(positions), side="right")
            - 1
        )
        order = np.argsort(sentence_idx, kind="stable")
        return sentence_idx[order], np.concatenate(matched_cues)[order]


def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts containing each word or stem, grouped by ``family``."""
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        words = Words.without_punctuation(batch["text"])
        encoded_words = words.strings().dictionary_encode()
        word_text_idx = np.repeat(np.arange(len(batch)), np.diff(words.first))
        families, family_idx = np.unique(
            batch["family"].to_numpy(), return_inverse=True
        )
        for form in word_forms(encoded_words.dictionary):
            encoded_form = form.dictionary_encode()
            codes = encoded_form.indices.fill_null(-1).to_numpy()[
                encoded_words.indices.to_numpy()
            ]
            has_form = codes >= 0
            vocab_size = len(encoded_form.dictionary)
            pairs = np.sort((word_text_idx * vocab_size + codes)[has_form])
            text_idx, code = np.divmod(pairs[run_starts(pairs)], max(vocab_size, 1))
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[text_idx]
            keys, key_idx = np.unique(
                family_idx[text_idx] * vocab_size + code, return_inverse=True
            )
            key_family_idx, cue_idx = np.divmod(keys, max(vocab_size, 1))
            yield pa.record_batch(
                {
                    "cue": encoded_form.dictionary.take(cue_idx),
                    "family": families[key_family_idx],
                    "toxic": np.bincount(key_idx[is_toxic], minlength=len(keys)),
                    "clean": np.bincount(key_idx[~is_toxic], minlength=len(keys)),
                }
            )


def make_bags(
    cues: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each labelled text to its sentence count and the cues in each sentence."""
    vocabulary = pa.array(cues, pa.string())
    for batch in split_batches(batches):
        sentences = Sentences(batch["text"])
        sentence_idx, cue_idx = sentences.find(vocabulary)
        sentence_offsets = np.searchsorted(sentences.text, np.arange(len(batch) + 1))
        cue_offsets = np.searchsorted(sentence_idx, sentence_offsets)
        yield pa.record_batch(
            {
                "is_toxic": batch["is_toxic"],
                "n_sentences": np.diff(sentence_offsets),
                "sentences": list_array(
                    sentence_idx - sentence_offsets[sentences.text[sentence_idx]],
                    cue_offsets,
                ),
                "cues": list_array(cue_idx, cue_offsets),
                "n_alike": batch["n_alike"],
            }
        )


@dataclass(frozen=True)
class NoisyOr:
    """A noisy-OR toxicity model over sentences.

    A sentence's logit is ``bias`` plus its cue weights. ``leak`` is the text-level baseline logit.
    """

    weights: dict[str, float]
    bias: float
    leak: float

    def assess(self, texts: pa.Array, threshold: float) -> pa.Array:
        """Return each text's score and, if it reaches ``threshold``, the offending sentences."""
        cues = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()), float)
        parts = [
            self._assess(texts[rows], cues, weights, threshold)
            for rows in slice_by_bytes(texts)
        ]
        return pa.concat_arrays(parts)

    def _assess(
        self, texts: pa.Array, cues: pa.Array, weights: np.ndarray, threshold: float
    ) -> pa.Array:
        sentences = Sentences(texts)
        sentence_idx, cue_idx = sentences.find(cues)
        text_idx, words = sentences.text, sentences.words
        # A hazard is -log(P(clean)), so noisy-OR reduces to a sum of hazards.
        hazards = np.logaddexp(
            0, self.bias + np.bincount(sentence_idx, weights[cue_idx], len(text_idx))
        )
        scores = -np.expm1(
            -np.logaddexp(0, self.leak) - np.bincount(text_idx, hazards, len(texts))
        )
        sentence_scores = -np.expm1(-hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_idx, sentence_scores)
        is_offending = (scores[text_idx] >= threshold) & (
            sentence_scores >= np.minimum(threshold, max_scores[text_idx])
        )
        text_idx = text_idx[is_offending]
        byte_spans = np.stack(
            [
                words.starts[sentences.first_word[is_offending]],
                sentences.ends[is_offending],
            ]
        )
        start, end = words.code_points(text_idx, byte_spans)
        spans = pa.StructArray.from_arrays(
            [start, end, sentence_scores[is_offending]], ["start", "end", "score"]
        )
        offending = list_array(
            spans, np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), offending], ["score", "offending"]
        )
