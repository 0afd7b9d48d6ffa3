"""Template matching using winnowed fingerprints followed by banded word-level alignment."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lendloom.llm.kernels.arrays import list_array
from lendloom.llm.kernels.words import Words, ngram_hashes, split_batches

NGRAM_SIZE = 3
WINDOW_SIZE = 4

# Templates with fewer words than this, such as license names, must match exactly.
EXACT_MATCH_THRESHOLD = 16

MATCH, MISMATCH, GAP = 2, -1, -1

_MAX_BAND = 48
_FILTER_SIZE = 1 << 20


class Alignment(NamedTuple):
    """A local alignment: words ``[start, end)`` contain ``matched`` template words, in order."""

    score: int
    start: int
    end: int
    matched: int


def winnow(ngrams: np.ndarray) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(ngrams, min(WINDOW_SIZE, len(ngrams)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(
    template: np.ndarray, words: np.ndarray, diagonal: int, band: int
) -> Alignment:
    """Find the best local alignment using banded Smith-Waterman.

    Template word ``i`` must align within ``band`` positions of word ``diagonal + i``.
    """
    positions = (
        diagonal - band + np.arange(len(template))[:, None] + np.arange(2 * band + 1)
    )
    is_equal = words.take(positions, mode="clip") == template[:, None]
    is_equal &= (positions >= 0) & (positions < len(words))
    match_scores = np.where(is_equal, MATCH, MISMATCH)
    gap_scores = GAP * np.arange(2 * band + 1)
    # The last row and column are zero padding that represents everything outside the band.
    scores = np.zeros((len(template) + 1, 2 * band + 2), np.int64)
    for row in range(len(template)):
        prev_row = scores[row - 1]
        best = np.maximum(
            np.maximum(prev_row[:-1] + match_scores[row], prev_row[1:] + GAP), 0
        )
        scores[row, :-1] = np.maximum.accumulate(best - gap_scores) + gap_scores
    row, col = np.unravel_index(scores.argmax(), scores.shape)
    score, matched = scores[row, col], 0
    start = end = positions[row, col] + 1
    while scores[row, col]:
        if scores[row, col] == scores[row - 1, col] + match_scores[row, col]:
            start = positions[row, col]
            matched = matched + is_equal[row, col]
            row = row - 1
        elif scores[row, col] == scores[row - 1, col + 1] + GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return Alignment(int(score), int(start), int(end), int(matched))


class TemplateIndex:
    """An inverted index from winnowed fingerprints to their positions in the templates."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float
    ) -> None:
        self._names = [name for name, _ in templates]
        self._min_coverage = min_coverage
        words = Words.without_punctuation(
            pa.array([text for _, text in templates], pa.string())
        )
        self._templates = np.split(words.hashes(), words.first[1:])[:-1]
        self._postings = defaultdict(list)
        self._n_fingerprints = []
        for template_id, template in enumerate(self._templates):
            if len(template) < NGRAM_SIZE:
                raise ValueError(
                    f"a template of {self._names[template_id]} has fewer than {NGRAM_SIZE} words"
                )
            ngrams = ngram_hashes(template, NGRAM_SIZE)
            positions = winnow(ngrams).tolist()
            self._n_fingerprints.append(len(positions))
            for position in positions:
                self._postings[int(ngrams[position])].append((template_id, position))

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's template matches, ordered by position."""
        prefilter = np.zeros(_FILTER_SIZE, bool)
        prefilter[[fingerprint % _FILTER_SIZE for fingerprint in self._postings]] = True
        for batch in split_batches(batches):
            words = Words.without_punctuation(batch["text"])
            match_rows = np.array(
                sorted(self._matches(words, prefilter)), np.int64
            ).reshape(-1, 4)
            starts, ends, template_ids, matched = match_rows.T
            text_idx = words.text_of(starts)
            spans = words.code_points(
                text_idx, np.stack([words.starts[starts], words.ends[ends - 1]])
            )
            fields = {
                "license": pa.array(self._names, pa.string()).take(template_ids),
                "start": spans[0],
                "end": spans[1],
                "coverage": matched / [len(self._templates[i]) for i in template_ids],
            }
            matches = pa.StructArray.from_arrays(list(fields.values()), list(fields))
            offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "matches": list_array(matches, offsets)}
            )

    def _matches(
        self, words: Words, prefilter: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield matches, keeping the highest-scoring where they overlap (e.g. related licenses)."""
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, NGRAM_SIZE)
        hits = np.flatnonzero(prefilter[(ngrams & (_FILTER_SIZE - 1)).view(np.int64)])
        diagonals = defaultdict(list)
        for hit, text_idx in zip(
            hits.tolist(), words.text_of(hits).tolist(), strict=True
        ):
            for template_id, position in self._postings.get(int(ngrams[hit]), ()):
                diagonals[text_idx, template_id].append(hit - position)
        candidates = []
        for (text_idx, template_id), votes in diagonals.items():
            offset, end = words.first[text_idx : text_idx + 2]
            for match in self._alignments(
                template_id, hashes[offset:end], np.sort(votes) - offset
            ):
                candidates.append(
                    (
                        -match.score,
                        offset + match.start,
                        offset + match.end,
                        template_id,
                        match.matched,
                    )
                )
        is_covered = np.zeros(len(hashes), bool)
        for _, start, end, template_id, matched in sorted(candidates):
            if not is_covered[start:end].any():
                is_covered[start:end] = True
                yield start, end, template_id, matched

    def _alignments(
        self, template_id: int, words: np.ndarray, votes: np.ndarray
    ) -> Iterator[Alignment]:
        """Align the template around each diagonal that has enough fingerprint hits in its band."""
        template = self._templates[template_id]
        is_short = len(template) < EXACT_MATCH_THRESHOLD
        band = 0 if is_short else min(len(template) // 3, _MAX_BAND)
        min_coverage = 1.0 if is_short else self._min_coverage
        # Each edited word invalidates up to NGRAM_SIZE fingerprints. Require half of those
        # expected to remain.
        min_votes = (
            self._n_fingerprints[template_id]
            * (1 - NGRAM_SIZE * (1 - min_coverage))
            / 2
        )
        if len(votes) < min_votes:
            return
        diagonals, counts = np.unique(votes, return_counts=True)
        is_visited = np.zeros(len(votes), bool)
        for diagonal in diagonals[np.argsort(-counts, kind="stable")].tolist():
            low, current, high = np.searchsorted(
                votes, [diagonal - band, diagonal, diagonal + band + 1]
            )
            if high - low >= min_votes and not is_visited[current]:
                is_visited[low:high] = True
                alignment = align(template, words, diagonal, band)
                if alignment.matched >= max(min_coverage * len(template), 1):
                    yield alignment
