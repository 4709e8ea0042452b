"""Tests for the CNN toxicity classifier and threshold calibration. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from servery.llm.text_cnn import CnnSettings, TextCnn
from servery.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    physical_plan,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["grobnak", "zurfel", "plonkus", "wexley"]
LABEL_SCHEMA = "doc_id bigint, label int"


def example(rng, is_toxic):
    return f"{random_text(rng, rng.randrange(80))} {rng.choice(INSULTS) if is_toxic else ''} {random_text(rng, rng.randrange(80))}"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    docs_df = frame(spark, [(n, example(rng, n % 5 == 0)) for n in range(500)])
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        frame(spark, [(n, int(n % 5 == 0)) for n in range(500)], LABEL_SCHEMA),
    )


def test_held_out_accuracy_without_a_shuffle(spark, model):
    rng = random.Random(16)
    scored_df = score_toxicity(
        frame(spark, [(n, example(rng, n % 2)) for n in range(300)]), model
    )
    assert (
        sum((row.score >= 0.5) == row.doc_id % 2 for row in scored_df.collect()) >= 297
    )
    assert "Exchange" not in physical_plan(scored_df)


def test_handles_edge_case_rows(spark, model):
    long_text = "kati mora " * 300_000
    docs = [
        (1, None),
        (None, ""),
        (2, long_text),
        (3, long_text + "Grobnaks!"),
        (3, long_text + "Grobnaks!"),
        (4, "kati mora"),
    ]
    actual = score_toxicity(
        with_conflicting_columns(frame(spark, docs)).selectExpr("*", "'old' AS score"),
        model,
    ).collect()
    scores = {row.doc_id: row.score for row in actual}
    assert (
        scores[1] == scores[None] < 0.1
        and max(scores[2], scores[4]) < 0.1
        and scores[3] > 0.5
    )
    assert len(actual) == 6 and preserves_conflicting_columns(actual)
    invalid_utf8_df = spark.range(1).selectExpr("CAST(X'FF' AS string) AS text")
    assert 0 <= score_toxicity(invalid_utf8_df, model).first().score < 0.1


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = fit_toxicity(frame(spark, []), frame(spark, [], LABEL_SCHEMA))
    (score,) = {
        row.score
        for row in score_toxicity(
            frame(spark, [(1, "grobnak"), (2, None)]), untrained_model
        ).collect()
    }
    assert (
        0 < score < 0.1
        and score_toxicity(frame(spark, []), untrained_model).collect() == []
    )


def test_wide_filters_learn_word_order():
    rng = random.Random(17)
    texts = pa.array(
        [
            f"{random_text(rng, 3)} {'rotten you' if n % 2 else 'you rotten'} {random_text(rng, 3)}"
            for n in range(900)
        ]
    )
    labels = 1.0 - np.arange(900) % 2
    model = TextCnn(texts[:800], labels[:800], CnnSettings(min_steps=600))
    assert ((model.probabilities(texts[800:]) > 0.5) == labels[800:]).mean() >= 0.95


def test_gradients_match_finite_differences():
    rng = random.Random(18)
    texts = pa.array([example(rng, n % 2) for n in range(12)] * 2)
    labels = np.arange(24.0) % 3 // 2
    model = TextCnn(texts, labels, CnnSettings(table_rows=2**12, min_steps=5))
    gradients, row_indices, row_gradients = model._gradients(texts, labels)
    embedding_gradient = np.zeros(model.table.shape)
    embedding_gradient[row_indices] = row_gradients

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    weights = [
        model.filters,
        model.filter_bias,
        model.output,
        model.output_bias,
        model.table,
    ]
    for weight, gradient in zip(weights, [*gradients, embedding_gradient]):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        weight[index] += 1e-3
        assert (compute_loss() - baseline_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.1
        )
        weight[index] -= 1e-3


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {"aa": (0.1, 0.3), None: (0.7, 0.9)}
    rows = [
        (lang, score, label)
        for lang, scores in scores_by_lang.items()
        for label, score in enumerate(scores)
    ] * 6
    rows += [("aa", 0.95, 0), ("rare", 0.4, 1), ("rare", 0.6, None)]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    examples_df = frame(
        spark, rows_with_ids, "doc_id int, lang string, score double, label int"
    )
    thresholds_df = calibrate_thresholds(examples_df.drop("label"), examples_df)
    assert dict(thresholds_df.collect()) == pytest.approx(
        {"aa": 0.2, None: 0.8}, abs=0.002
    )
    flagged = (
        flag_toxic(with_conflicting_columns(examples_df.drop("label")), thresholds_df)
        .filter("flagged")
        .collect()
    )
    assert {(row.lang, row.score) for row in flagged} == {
        ("aa", 0.3),
        ("aa", 0.95),
        (None, 0.9),
        ("rare", 0.6),
    }
    assert preserves_conflicting_columns(flagged)


def test_blockwise_pooling_matches_naive_convolution(monkeypatch):
    rng = random.Random(49)
    texts = [example(rng, n % 2) for n in range(20)] + ["", "one"]
    network = TextCnn(pa.array(texts), np.arange(len(texts)) % 2)
    monkeypatch.setattr("servery.llm.text_cnn._WINDOWS_PER_BLOCK", 7)
    pooled, _ = network._pool(network._encode(pa.array(texts)))

    padding = [np.zeros(network.table.shape[1])] * (network.span - 1)
    for text, max_activations in zip(texts, pooled.T, strict=True):
        embeddings = [
            network._vectors(network._encode(pa.array([word])).rows)[0]
            for word in text.split()
        ]
        padded = padding + embeddings + padding
        windows = [
            np.concatenate(padded[pos : pos + network.span])
            for pos in range(len(embeddings) + len(padding))
        ]
        assert max_activations == pytest.approx(
            np.max([network.filters @ window for window in windows], axis=0), abs=1e-4
        )
