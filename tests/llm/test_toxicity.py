"""Tests for the toxicity model trained on document-level labels. Offensive words are synthetic."""

import math
import random
import zlib

import pytest

from lendloom.llm import queries, toxicity
from lendloom.llm.kernels.sentences import NoisyOr
from lendloom.llm.toxicity import ToxicityModel, ToxicityTrainer
from lendloom.runtime import create_small_df
from tests import brute_force
from tests.llm.corpus import documents, make_vocabulary
from tests.support import collect_by_key

INSULTS = ["grubnik", "flörg", "snerk"]
LABEL_SCHEMA = "doc_id long, toxic int"
FIXED_WEIGHT_MODEL = ToxicityModel(
    NoisyOr({"snerk": 9.0, "meh": 4.5}, bias=-5.0, leak=-4.0)
)


def make_synthetic_texts(count, seed):
    """Return (text, toxic sentence) pairs, where the sentence is None for clean texts."""
    rng = random.Random(seed)
    words = make_vocabulary(500)
    rows = []
    for _ in range(count):
        sentences = [
            " ".join(rng.choices(words, k=8)) + "." for _ in range(rng.randint(1, 30))
        ]
        toxic_sentence = None
        if rng.random() < 0.2:
            toxic_sentence = (
                f"Été {rng.choice(words)} «{rng.choice(INSULTS).upper()}», ok!"
            )
        sentences.insert(rng.randrange(len(sentences)), toxic_sentence or "Été, ok!")
        rows.append((" ".join(sentences), toxic_sentence))
    return rows


def tables(spark, rows):
    labels = [(doc_id, int(bool(toxic))) for doc_id, (_, toxic) in enumerate(rows)]
    return documents(spark, [text for text, _ in rows]), create_small_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return queries.train_toxicity_model(
        *tables(spark, make_synthetic_texts(600, seed=5))
    )


def test_learns_toxic_sentences_from_document_labels(spark, model):
    assert set(model.scorer.weights) == {*INSULTS, "grubn*", "grubni*"}
    plural, benign = model.score(
        documents(spark, ["Those grubniks!", "Those grubs!"])
    ).collect()
    assert plural.score > 10 * benign.score
    unseen = make_synthetic_texts(300, seed=6)
    for doc_id, row in collect_by_key(
        model.score(tables(spark, unseen)[0]), "doc_id"
    ).items():
        text, toxic_sentence = unseen[doc_id]
        assert (row.score >= 0.5) == bool(toxic_sentence)
        assert [text[span.start : span.end] for span in row.offending] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_training_ignores_held_out_labels_and_row_order(spark, model, tmp_path):
    docs_df, labels_df = tables(spark, make_synthetic_texts(600, seed=5))
    is_held_out = {n: zlib.crc32(str(n).encode()) % 5 == 0 for n in range(600)}
    flipped = [(n, toxic ^ is_held_out[n]) for n, toxic in labels_df.collect()]
    dirty_labels_df = create_small_df(
        spark, [*flipped, *flipped[:50], (None, 1), (7, None), (9_999, 1)], LABEL_SCHEMA
    )
    queries.train_toxicity_model(
        docs_df.union(docs_df).repartition(3), dirty_labels_df
    ).save(spark, f"{tmp_path}/m.json")
    assert ToxicityModel.load(spark, f"{tmp_path}/m.json") == model


def test_learns_co_occurring_insult_but_not_benign_word_in_near_duplicates(spark):
    rng = random.Random(7)
    rows = [row for row in make_synthetic_texts(900, seed=5) if not row[1]]
    insults = [*INSULTS, "zorp", "blit"]
    rows += [(f"Take {n}, {insults[n % 5]}.", True) for n in range(40)]
    rows += [
        (f"Take {n}, {' '.join(rng.sample(insults, 3))}. Wug!", True) for n in range(30)
    ]
    rows += [(f"Take {n}, zorp. Lark!", True) for n in range(30)]
    rows += [(f"Take {n}.", False) for n in range(300)]
    fitted_model = ToxicityTrainer().fit(*tables(spark, rows))
    insult, benign = fitted_model.score(
        documents(spark, ["What a wug.", "What a lark."])
    ).collect()
    assert insult.score > 0.5 and benign.score < 0.01


def test_learns_all_insults_despite_many_toxic_near_duplicates(spark):
    rng = random.Random(8)
    rows = make_synthetic_texts(600, seed=5)
    words = make_vocabulary(2000, seed=1)
    for n in range(1000):
        pos = rng.randrange(len(words))
        rows.append(
            (f"{' '.join([*words[:pos], f'copy{n}', *words[pos:]])}. Snerk!", True)
        )
    fitted_model = ToxicityTrainer().fit(*tables(spark, rows))
    assert set(fitted_model.scorer.weights) == {*INSULTS, "grubn*", "grubni*"}
    texts = [*(f"What a {insult}." for insult in INSULTS), " ".join(words)]
    assert [
        row.text for row in fitted_model.keep_clean(documents(spark, texts)).collect()
    ] == texts[-1:]


def test_learns_all_insults_despite_many_stronger_features(spark):
    rng = random.Random(9)
    rows = make_synthetic_texts(600, seed=5)
    words = make_vocabulary(2000, seed=1)
    rows += [
        (f"{' '.join(rng.sample(words, len(words)))}. Snerk!", True) for _ in range(80)
    ]
    fitted_model = ToxicityTrainer().fit(*tables(spark, rows))
    insults_df = documents(spark, [f"What a {insult}." for insult in INSULTS])
    assert fitted_model.keep_clean(insults_df).count() == 0


def test_long_fit_releases_finished_jobs_and_uses_one_block_per_partition(
    spark, model, monkeypatch
):
    release_calls = []
    partition_sizes = []
    original_blocks = toxicity._blocks

    def blocks_spy(bags):
        blocks = original_blocks(bags)
        partition_sizes.extend(blocks.glom().map(len).collect())
        return blocks

    monkeypatch.setattr(toxicity, "_blocks", blocks_spy)
    monkeypatch.setattr(toxicity, "_BYTES_PER_RELEASE", 1 << 10)
    monkeypatch.setattr(toxicity, "release_finished_jobs", release_calls.append)
    assert (
        queries.train_toxicity_model(*tables(spark, make_synthetic_texts(600, seed=5)))
        == model
    )
    assert partition_sizes == [1] * 4 and len(release_calls) > 2


def test_document_score_is_noisy_or_of_sentence_scores(spark):
    [row] = FIXED_WEIGHT_MODEL.score(
        documents(spark, ["Fine. Meh 3.5 stars?! ...\n\nwell, meh"])
    ).collect()
    p_clean = math.prod(1 / (1 + math.exp(logit)) for logit in (-4.0, -5.0, -0.5, -0.5))
    assert row.score == pytest.approx(1 - p_clean)
    assert [span[:2] for span in row.offending] == [(6, 21), (27, 36)]


def test_handles_edge_case_inputs(spark, model):
    long_text = "Nothing to see here " * 100_000
    texts = [None, "", "?!", long_text, f"{long_text} snerk", "snerk", "snerk"]
    df = documents(spark, texts, [None, 1, 2, 3, 4, 5, 5])
    assert [row.score >= 0.5 for row in model.score(df).collect()] == [False] * 4 + [
        True
    ] * 3
    assert model.keep_clean(df).collect() == df.collect()[:4]
    assert model.score(df.limit(0)).count() == 0
    single_class_model = ToxicityTrainer().fit(
        df, create_small_df(spark, [(5, 1)], LABEL_SCHEMA)
    )
    assert single_class_model.keep_clean(df).count() == len(texts)
    featureless_model = ToxicityTrainer().fit(
        df, create_small_df(spark, [(1, 0), (2, 0), (5, 1)], LABEL_SCHEMA)
    )
    assert not featureless_model.scorer.weights


def test_auc_and_accuracy_on_held_out_corpus_documents(spark, data_root):
    corpus_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, corpus_dir).where("held_out")
    eval_pdf = scored_df.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert brute_force.auc(eval_pdf.toxic, eval_pdf.score) > 0.97
    assert (eval_pdf.predicted == eval_pdf.toxic).mean() > 0.98
