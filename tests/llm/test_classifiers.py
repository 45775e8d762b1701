"""Tests for the quality and toxicity classifiers."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import SCHEMA, run_corpus_sql, generate_random_text
from tests.support import rows
from tillsight.llm import quality, queries, toxicity
from tillsight.llm.training import SamplingConfig, sigmoid

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
FIT_FUNCTIONS = [quality.fit_quality, toxicity.fit_toxicity]


@pytest.fixture(scope="module")
def insult_model() -> toxicity.ToxicityModel:
    # The insult and its misspellings below are made up for the test.
    rng = random.Random(2)
    texts = [
        generate_random_text(rng, 40) + " snorklewit" * (i % 4 == 0) for i in range(200)
    ]
    targets = np.array(["snorklewit" in text for text in texts], int)
    return toxicity.train(
        pa.array(texts), targets, toxicity.Subwords(), toxicity.Training(), 1
    )


@pytest.mark.parametrize(
    "query, label, folds, fold, least_recall",
    [
        (queries.quality_scores, "quality", 4, 2, 0.97),
        (queries.toxicity_scores, "toxic", 3, 1, 0.85),
    ],
)
def test_held_out_accuracy(spark, data_root, query, label, folds, fold, least_recall):
    sf_dir = f"{data_root}/sf0.1"
    true_labels = dict(run_corpus_sql(f"SELECT doc_id, {label} FROM labels", sf_dir))
    scored_rows = query(spark, sf_dir).collect()
    assert [(len(scored_rows),)] == run_corpus_sql(
        "SELECT count(*) FROM documents", sf_dir
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    for target, min_recall in ((0, 0.97), (1, least_recall)):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == target
        ]
        assert np.mean([row.predicted == target for row in held_out_rows]) >= min_recall


def test_subwords_generalize_to_unseen_misspellings(insult_model):
    filler = generate_random_text(random.Random(9), 20)
    suffixes = ["SNORKLEWIT!", "snorklewitt", "snorklew1t", "xsnorklewit", "kettle", ""]
    scores = sigmoid(
        insult_model.log_odds(pa.array([f"{filler} {suffix}" for suffix in suffixes]))
    )
    assert (scores >= 0.7).tolist() == [True, True, True, True, False, False]


def test_scores_match_softmax_of_mean_embeddings(insult_model):
    model = insult_model
    texts = pa.array(["bade snorkle snorkle fi", "ku", "wit " * 99 + "norkl"])
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings, strict=True))
    hidden = np.zeros((len(texts), model.embeddings.shape[1]))
    bucket_mask = np.ones(2**model.subwords.bits + 1, bool)
    bucket_mask[-1] = False
    for text_idx, bucket, weight in zip(
        *model.subwords.bags(texts, bucket_mask), strict=True
    ):
        hidden[text_idx] += weight * embeddings.get(bucket, 0)
    logits = hidden @ model.output + model.bias
    assert model.log_odds(texts) == pytest.approx(logits[:, 1] - logits[:, 0], rel=1e-4)


def test_scores_are_independent_of_chunk_size(insult_model, monkeypatch):
    texts = pa.array(["bade snorkle fi", None, "é" * 30 + "snorklewit" * 9, "..."])
    expected = insult_model.log_odds(texts)
    for chunk_size in (1, 7):
        monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", chunk_size)
        assert insult_model.log_odds(texts) == pytest.approx(expected)


def test_scoring_very_long_word_uses_bounded_memory(insult_model):
    word = "bade" * 2**20
    tracemalloc.start()
    try:
        insult_model.log_odds(pa.array([word]))
        assert tracemalloc.get_traced_memory()[1] < 20 * len(word)
    finally:
        tracemalloc.stop()


def test_single_update_matches_ftrl_formula():
    ftrl = quality.Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, min_updates=1)
    model = quality.train(
        pa.array(["word"]), np.array([1]), quality.WordNgrams(), ftrl, 0
    )
    expected_weight = (0.5 - 0.1) / ((1 + 0.5) / 2 + 0.25)
    assert [*model.weights, model.bias] == pytest.approx([expected_weight] * 3)


def test_sampling_respects_limits_regardless_of_partitioning(table):
    docs = table(SCHEMA, [(doc_id, f"{doc_id:010}", None) for doc_id in range(60)])
    labels = table(
        LABELS_SCHEMA, [(doc_id, int(doc_id < 3), None) for doc_id in range(90)]
    )
    args = (labels, "quality", "doc_id", "text")
    texts, targets = SamplingConfig(rows_per_label=5).draw(docs, *args)
    assert sorted(targets) == [0] * 5 + [1] * 3
    assert (
        SamplingConfig(bytes_per_label=59).draw(docs.repartition(7), *args)[0] == texts
    )


def test_oversized_texts_do_not_consume_sample_budget(table):
    docs = table(
        SCHEMA, [(doc_id, "x" * (5, 95)[doc_id % 2], None) for doc_id in range(20)]
    )
    labels = table(LABELS_SCHEMA, [(doc_id, 1, None) for doc_id in range(20)])
    config = SamplingConfig(bytes_per_label=100, bytes_per_text=10)
    assert (
        config.draw(docs, labels, "quality", "doc_id", "text")[0].to_pylist()
        == [b"xxxxx"] * 10
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_edge_case_scores_depend_only_on_text(table, odd_docs, odd_rows, fit):
    label_rows = [
        (row[0], label, label) for row, label in zip(odd_rows, [0, 1, None, 7] * 99)
    ]
    model = fit(odd_docs, table(LABELS_SCHEMA, label_rows + label_rows))
    scored_rows = model.score(odd_docs).select("text", "score", "predicted").collect()
    assert len(scored_rows) == len(odd_rows)
    for text, score, predicted in scored_rows:
        assert score == pytest.approx(
            sigmoid(model.log_odds(pa.array([text or ""])))[0]
        )
        assert predicted == (score >= 0.7)


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_scores_default_to_half_without_labels(table, no_docs, fit):
    model = fit(no_docs, table(LABELS_SCHEMA, []))
    assert rows(model.score(no_docs)) == []
    assert rows(model.score(table(SCHEMA, [(1, "any", None)]))) == [
        (1, "any", None, 0.5, 0)
    ]
