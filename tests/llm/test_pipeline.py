"""Tests for the corpus pipeline stages. The offensive word is synthetic."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lendloom.llm.packing import PackingResult
from lendloom.llm.queries import TOKENIZER
from lendloom.runtime import materialize, create_small_df
from tests.llm.corpus import make_vocabulary, with_clashing_columns

CLEAN, TOXIC = range(100), range(100, 130)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(14)
    words = make_vocabulary(300)
    texts = {
        n: " ".join(rng.choices(words, k=80)) + " snerk" * (n in TOXIC)
        for n in range(130)
    }
    texts |= {200: texts[0].upper(), 201: f"{texts[1]} again", 202: None, 203: ""}
    rows = [(n, text, ("a", "a", "b", None)[n % 4]) for n, text in texts.items()]
    docs_df = create_small_df(
        spark, [*rows, rows[5]], "doc_id long, text string, source string"
    )
    path = tmp_path_factory.mktemp("corpus")
    with_clashing_columns(docs_df).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n in TOXIC)) for n in range(125)]
    create_small_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_processes_the_previous_stage_output(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    input_rows = set(docs_df.collect())
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert set(docs_df.collect()) <= input_rows
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
    assert ids_by_stage["toxicity"] == Counter([*CLEAN, 5, 200, 201, 202, 203])
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter(
        [0, 5, 202]
    )
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter([201])
    source_counts = Counter(row.source for row in docs_df.collect() if row.text)
    assert source_counts == {"a": 17, "b": 33, None: 50}
    packed_rows = corpus_pipeline.run(spark, folder).collect()
    assert Counter(row.doc_id for row in packed_rows) == ids_by_stage["mixing"]


def test_packing_stage_preserves_all_token_ids(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}")
    expected = [
        (row.doc_id, [*tokenizer.encode(row.text or "").ids, 0])
        for row in docs_df.collect()
    ]
    packed_df = materialize(
        corpus_pipeline.pack_sequences(spark, docs_df, folder), "packing"
    )
    actual = []
    for row in PackingResult(packed_df, None).sequences().collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        actual += zip(row.doc_ids, map(np.ndarray.tolist, chunks), strict=True)
    assert sorted(actual) == sorted(expected)


def test_every_stage_handles_empty_input(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.count() == 0
