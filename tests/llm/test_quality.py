"""Test k-nearest-neighbour quality scoring. Low-quality examples are deliberately corrupted text."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from servery.llm.quality import fit_quality, score_quality, term_counts
from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    physical_plan,
    random_text,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, label int"


def example(rng, is_high_quality):
    tokens = words(rng, rng.randrange(20, 150), rng.choice(["aa", "bb"]))
    corrupted_texts = [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:4] * 20),
    ]
    return " ".join(tokens) if is_high_quality else rng.choice(corrupted_texts)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(19)
    docs = frame(spark, [(n, example(rng, n % 4)) for n in range(300)])
    return fit_quality(
        docs, frame(spark, [(n, int(n % 4 > 0)) for n in range(300)], LABEL_SCHEMA)
    )


def test_held_out_accuracy_and_exact_neighbours(spark, model):
    rng = random.Random(20)
    scored = score_quality(
        frame(spark, [(n, example(rng, n % 2)) for n in range(600)], partitions=1),
        model,
    )
    assert "Exchange" not in physical_plan(scored)
    assert sum((row.score >= 0.5) == row.doc_id % 2 for row in scored.collect()) >= 594

    mixed_texts = [f"{example(rng, True)} {example(rng, False)}" for _ in range(40)]
    for text, score in zip(mixed_texts, model.scores(pa.array(mixed_texts))):
        (vector,) = model.space.project(term_counts(pa.array([text])))
        cosines = [
            float(vector @ other / np.linalg.norm(vector) / np.linalg.norm(other))
            for other in model.vectors
        ]
        nearest = sorted(zip(cosines, model.labels), reverse=True)[:9]
        expected = sum(cosine**8 * label for cosine, label in nearest) / sum(
            cosine**8 for cosine, _ in nearest
        )
        assert score == pytest.approx(expected, abs=1e-4)


def test_edge_case_rows(spark, model):
    rng = random.Random(21)
    clean_text = random_text(rng, 100)
    corrupted_text = clean_text + " " + " | ".join(words(rng, 200_000))
    docs = [
        (1, None),
        (None, ""),
        (2, " \n"),
        (3, clean_text),
        (3, clean_text),
        (4, corrupted_text),
    ]
    rows = score_quality(with_conflicting_columns(frame(spark, docs)), model).collect()
    assert {row.doc_id: round(row.score) for row in rows} == {
        1: 0,
        None: 0,
        2: 0,
        3: 1,
        4: 0,
    }
    assert len(rows) == 6 and preserves_conflicting_columns(rows)


def test_score_includes_all_tied_neighbours(spark):
    docs = frame(spark, [(1, "one two"), (2, "two one")])
    tied_model = fit_quality(
        docs, frame(spark, [(1, 0), (2, 1)], LABEL_SCHEMA), neighbours=1
    )
    assert [row.score for row in score_quality(docs, tied_model).collect()] == [
        0.5,
        0.5,
    ]


def test_empty_training_set_and_empty_input(spark):
    untrained_model = fit_quality(frame(spark, []), frame(spark, [], LABEL_SCHEMA))
    scored = score_quality(frame(spark, [(1, "word"), (2, None)]), untrained_model)
    assert dict(scored.drop("text").collect()) == {1: 0.5, 2: 0}
    assert score_quality(frame(spark, []), untrained_model).collect() == []


def test_fit_releases_training_sample_memory(spark, monkeypatch):
    rng, retained_bytes = random.Random(22), []
    docs = frame(spark, [(n, random_text(rng, 2000)) for n in range(60)])
    labels = frame(spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA)
    baseline_bytes = pa.total_allocated_bytes()
    mock_pool = SimpleNamespace(
        release_unused=lambda: retained_bytes.append(
            pa.total_allocated_bytes() - baseline_bytes
        )
    )
    monkeypatch.setattr(pa, "default_memory_pool", lambda: mock_pool)
    assert len(fit_quality(docs, labels).labels) == 60
    assert len(retained_bytes) == 1 and retained_bytes[0] < 100_000
