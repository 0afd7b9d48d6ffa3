"""Tests for tokenization, chunking and sequence packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendloom.llm import queries
from lendloom.llm.kernels import tokens
from lendloom.llm.kernels.bins import best_fit_decreasing, lower_bound
from lendloom.llm.packing import pack, tokenize
from lendloom.runtime import create_small_df
from tests.llm.corpus import documents, make_random_texts
from tests.support import connect_duckdb


def tokenizer_file(name=queries.TOKENIZER):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def reference_token_ids(texts, name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def optimal_bin_count(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    feasible_bins = [n for n, load in enumerate(loads) if load + first <= capacity]
    options = [(*loads[:n], loads[n] + first, *loads[n + 1 :]) for n in feasible_bins]
    return min(
        optimal_bin_count(rest, capacity, option)
        for option in [*options, (*loads, first)]
    )


def validate_and_count_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    fragments = [
        *" \n\t\r.,'\x00\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000\ufeff",
        " ",
        "\n",
        "'s",
        "'ll",
    ]
    fragments += [
        "the",
        "A",
        "s",
        "42",
        "é",
        "e\u0301",
        "—",
        "«",
        "語",
        "\U0001f600",
        "<|endoftext|>",
    ]
    texts = [None, "", *make_random_texts(random.Random(9), fragments, 6_000, most=25)]
    encoder = tokens.Encoder(Path(tokenizer_file(name)).read_text("utf-8"))
    actual = []
    for batch in (
        texts[:2],
        *(texts[i : i + 1_000] for i in range(2, len(texts), 1_000)),
    ):
        ids, offsets = encoder.encode(pa.array(batch, pa.string()))
        actual += [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(texts, name)


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 24), st.data())
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(0, capacity), min_size=1, max_size=8))
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lower_bound(np.array(lengths), capacity)
        <= optimal_bin_count(lengths, capacity)
        <= max(bins) + 1
    )


def test_best_fit_picks_tightest_bin_and_lower_bound_exceeds_volume_bound():
    assert best_fit_decreasing(np.array([1, 14, 10, 9]), 20).tolist() == [1, 0, 1, 1]
    assert lower_bound(np.full(10, 34), 100) == 5
    assert lower_bound(np.array([70] * 4 + [35] * 4), 100) == 6


def test_exchanges_between_suboptimal_partitions_reduce_sequence_count(
    spark, at_any_size
):
    rng = random.Random(10)
    chunks_df = create_small_df(
        spark, [(n, rng.randint(15, 60)) for n in range(900)], "n int, length int"
    )
    baseline, packing = (
        pack(chunks_df, 100, partition_size=50, exchanges=n) for n in (0, 2)
    )
    placements = packing.placements.collect()
    certificates = packing.certificates.collect()
    assert sorted(row[:2] for row in placements) == chunks_df.collect()
    n_sequences = validate_and_count_sequences(placements, 100)
    assert n_sequences < validate_and_count_sequences(
        baseline.placements.collect(), 100
    )
    assert n_sequences == sum(row.n_sequences for row in certificates)
    assert all(row.lower_bound <= row.n_sequences for row in certificates)


def test_sequences_preserve_all_token_ids_for_edge_case_inputs(spark):
    texts = [None, "", "twice", "twice", " a" * 63, " a" * 64, "é long one " * 30_000]
    df = documents(spark, texts, [None, 1, 2, 2, 3, 4, 5])
    actual = Counter()
    for row in (
        pack(tokenize(df, tokenizer_file(), max_tokens=64), 64).sequences().collect()
    ):
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual.update(
            zip(row.doc_ids, (tuple(chunk.tolist()) for chunk in chunks), strict=True)
        )
    expected = Counter(
        (row.doc_id, (*ids, 0)[max(end - 64, 0) : end])
        for row, ids in zip(df.collect(), reference_token_ids(texts), strict=True)
        for end in range(len(ids) + 1, 0, -64)
    )
    assert actual == expected
    assert queries.packing_manifest(df.limit(0)).count() == 0


def test_pack_handles_edge_case_chunks(spark):
    chunks_df = create_small_df(
        spark, [(None, "x", 1), (5, "y", 2)], "length int, offset string, bin int"
    )
    placements_df = pack(chunks_df, 5).placements
    assert placements_df.columns == ["length", "offset", "bin", "sequence_id"]
    assert validate_and_count_sequences(placements_df.collect(), 5) == 1
    with pytest.raises(ValueError, match="1 pieces"):
        pack(chunks_df, 4)


def test_packs_corpus_with_minimal_padding(spark, data_dir):
    placements = queries.packed_pieces(spark, data_dir).collect()
    texts = dict(
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    token_ids = {
        n: np.array([*ids, 0], "<u4")
        for n, ids in zip(texts, reference_token_ids(texts.values()))
    }
    for row in placements:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.piece == -(-row.start // 2048) and (
            row.length == 2048 or not row.piece
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in placements) == n_tokens
    assert validate_and_count_sequences(placements, 2048) <= 1.005 * n_tokens / 2048 + 1
