"""Tests for PII extraction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from lendloom.llm import pii, queries
from lendloom.llm.kernels.contexts import BITMAP_WORDS, ordinary_fillers, with_keys
from lendloom.llm.kernels.identifiers import SEED_KINDS, find_seeds
from lendloom.llm.kernels.words import Words
from lendloom.llm.pii import PiiExtractor
from tests.llm.corpus import documents, format_spans, make_random_texts
from tests.support import collect_by_key, connect_duckdb

CARD_NUMBER = "4111 1111 1111 1111"


def find_spans_with_regex(text):
    def extract_digits(value):
        return [int(character) for character in re.sub("[^0-9]", "", value)]

    def is_valid_card(value):
        weighted = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return (
            16 <= len(extract_digits(value)) <= 19
            and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": ("[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_identifiers(spark, texts, extractor):
    rows = extractor.extract(documents(spark, texts)).documents.collect()
    spans = [(texts[row.doc_id], span) for row in rows for span in row.spans]
    return {
        text[span.start : span.end] for text, span in spans if span.kind == "identifier"
    }


def test_seed_spans_match_regex_reference():
    fragments = [
        *"a.@-_+() \né٣0",
        ".",
        "1.2",
        "255",
        "256",
        "007",
        "+1",
        "x.org",
        "a@b",
        CARD_NUMBER,
        "5550",
    ]
    seen_kinds = set()
    for text in make_random_texts(random.Random(13), fragments, 30_000, most=20):
        assert find_seeds(text) == find_spans_with_regex(text)
        seen_kinds.update(kind for kind, _, _ in find_seeds(text))
    assert seen_kinds == set(SEED_KINDS)


def test_bootstraps_new_identifiers_and_contexts_from_seeds(spark, at_any_size):
    local_numbers = [f"555-01{n:02}" for n in range(4)]
    texts = [f"Ring me on +44 20 7946 0{n:03} soon" for n in range(60)]
    texts += [f"Or ring me on {number}." for number in local_numbers]
    # This context's share of known identifiers is too low until the local numbers are learned.
    texts += [f"Fax +44 20 7946 1{n:03}" for n in range(8)] + [
        f"Fax {n}" for n in local_numbers
    ]
    texts += [
        "Fax Desk-77/B",
        "Order 555-9999 shipped",
        *["Order +1 202 555 0100 shipped"] * 50,
    ]
    assert collect_identifiers(spark, texts, PiiExtractor(iterations=1)) == set(
        local_numbers
    )
    assert collect_identifiers(spark, texts, PiiExtractor()) == {
        *local_numbers,
        "Desk-77/B",
    }


def test_rejects_contexts_dominated_by_ordinary_words(spark):
    texts = [f"One of the +44 20 7946 0{n:03} lines" for n in range(9)]
    texts += [f"Ring me on +44 20 7946 1{n:03} soon" for n in range(9)]
    texts += [
        "One of the XK-20944 lines",
        "Ring me on 555-0100 soon",
        "Ring me on Monday soon",
    ]
    # Duplicate seeds must not increase either the entity count or the ordinary word count.
    texts += [texts[0], texts[9]] * 600
    # Ten entities in 500 distinct fillers is exactly the 2% threshold; one more word falls below it.
    words = ["".join(letters) for letters in product("abcdefgh", repeat=3)][:490]
    texts += [f"One of the {word} lines." for word in words]
    assert collect_identifiers(spark, texts, PiiExtractor()) == {"555-0100", "XK-20944"}
    assert collect_identifiers(spark, [*texts, "OF THE red LINES"], PiiExtractor()) == {
        "555-0100"
    }


def test_early_context_pruning_limits_emitted_ordinary_words(spark, monkeypatch):
    texts = [f"One of the +44 20 7946 0{n:03} lines" for n in range(9)]
    texts += [f"Ring me on +44 20 7946 1{n:03} soon" for n in range(9)]
    texts += ["One of the XK-20944 lines", "Ring me on 555-0100 soon"]
    words = ["".join(letters) for letters in product("abcdefghijk", repeat=4)]
    texts += [f"One of the {word} lines." for word in words]
    n_emitted = spark.sparkContext.accumulator(0)

    def ordinary_fillers_spy(*args):
        for batch in ordinary_fillers(*args):
            n_emitted.add(len(batch))
            yield batch

    monkeypatch.setattr(pii, "ordinary_fillers", ordinary_fillers_spy)
    assert collect_identifiers(spark, texts, PiiExtractor()) == {"555-0100"}
    assert 0 < n_emitted.value < len(words) / 2


def test_duplicate_ordinary_sentences_do_not_disqualify_a_context(spark):
    texts = [f"Ring me on +44 20 7946 1{n:03} soon" for n in range(9)]
    texts += ["Ring me on 555-0100 soon", "Ring me on Monday soon. " * 600]
    texts += ["Ring me on Monday soon"] * 600
    assert collect_identifiers(spark, texts, PiiExtractor()) == {"555-0100"}


def test_ordinary_fillers_match_naive_reference():
    fragments = ["of ", "The ", "été, ", "किताब ", "x1 ", "a.b@c ", "\n"]
    texts = make_random_texts(random.Random(15), fragments, 500, most=8)
    expected = defaultdict(set)
    for text in texts:
        ordinary_words = [
            "" if re.search("[0-9@]", w) else w.strip(",") for w in text.lower().split()
        ]
        words = ["", "", *ordinary_words, ""]
        for prev2, prev1, word, next_word in zip(
            *(words[i:] for i in range(4)), strict=False
        ):
            contexts = {
                f"{prev1 and prev2} {prev1} _",
                f"{prev1} _",
                f"{prev1} _ {next_word}",
            }
            for context in {pattern.strip() for pattern in contexts if word} - {"_"}:
                expected[context].add(word)
    [keyed_batch] = with_keys([pa.record_batch({"pattern": list(expected)})])
    all_ones_bitmap = SimpleNamespace(value=~np.zeros(BITMAP_WORDS, np.uint64))
    [actual] = ordinary_fillers(all_ones_bitmap, [pa.record_batch({"text": texts})])
    assert sorted(zip(*actual.to_pydict().values(), strict=True)) == sorted(
        (key, filler)
        for key, words in zip(
            keyed_batch["key"].to_pylist(), expected.values(), strict=True
        )
        for filler in Words.between_spaces(pa.array(words))
        .hashes()
        .view(np.int64)
        .tolist()
    )


def test_handles_edge_case_inputs(spark):
    adversarial_text = " ".join(
        fragment * 200_000 for fragment in ("a", "@a", "7", "1.", "+1", "0")
    )
    texts = [
        None,
        "",
        f"\U0001f600 {CARD_NUMBER}",
        f"\U0001f600 {CARD_NUMBER}",
        f"{adversarial_text} x@example.org",
    ]
    df = documents(spark, texts, [None, 1, 2, 2, 3])
    rows = sorted(
        PiiExtractor().extract(df).documents.collect(), key=lambda r: r.doc_id or 0
    )
    assert [row.spans for row in rows[:4]] == [
        [],
        [],
        [("card", 2, 21)],
        [("card", 2, 21)],
    ]
    assert rows[4].spans[0] == ("email", len(adversarial_text) + 1, len(texts[4]))
    assert PiiExtractor().extract(df.limit(0)).documents.count() == 0


def test_corpus_output_includes_every_seed_span(spark, data_dir):
    rows_by_id = collect_by_key(queries.personal_data_spans(spark, data_dir), "doc_id")
    for doc_id, text in (
        connect_duckdb(data_dir).sql("SELECT doc_id, text FROM documents").fetchall()
    ):
        spans, row = find_spans_with_regex(text), rows_by_id[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(format_spans(spans).encode()).hexdigest()
        )
        assert row.spans.startswith(format_spans(spans))
        assert sum(row[f"n_{kind}"] for kind in SEED_KINDS) == len(spans)
