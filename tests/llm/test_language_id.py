"""Test the conditional random field: inference against enumeration of all label sequences, and held-out accuracy."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from servery.llm.chains import forward_backward
from servery.llm.language_id import fit_language_id, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    frame,
    preserves_conflicting_columns,
    physical_plan,
    random_text,
    with_conflicting_columns,
)

LANGS = list(SYLLABLES)
LABEL_SCHEMA = "doc_id bigint, label string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(22)
    docs = frame(
        spark,
        [(n, random_text(rng, 60, LANGS[n % 3])) for n in range(150)]
        + [(150, None), (151, "12")],
    )
    return fit_language_id(
        docs, frame(spark, [(n, LANGS[n % 3]) for n in range(152)], LABEL_SCHEMA)
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(2)
    boundaries = np.cumsum([0, 1, 7, 2, 8, 1, 1, 6, 8, 5])
    scores = rng.normal(0, 2, (3, boundaries[-1]))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(boundaries):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            scores[paths, positions].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        np.add.at(marginals, (paths, positions), weights[:, None] / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    posterior = forward_backward(
        scores, transitions, np.isin(np.arange(boundaries[-1]) + 1, boundaries)
    )
    assert posterior.marginals() == pytest.approx(marginals, abs=1e-5)
    assert posterior.transition_counts() == pytest.approx(transition_counts, abs=1e-4)


def test_held_out_accuracy_without_shuffle(spark, model):
    rng = random.Random(23)
    predictions = identify_languages(
        frame(
            spark, [(n, random_text(rng, 1 + n % 7, LANGS[n % 3])) for n in range(300)]
        ),
        model,
    )
    assert (
        sum(row.lang_pred == LANGS[row.doc_id % 3] for row in predictions.collect())
        >= 297
    )
    assert "Exchange" not in physical_plan(predictions)


def test_spans_split_at_code_switches_and_unknown_words_inherit_surrounding_language(
    spark, model
):
    rng = random.Random(24)
    lengths = {"cc": 5, "bb": 25, "aa": 5}
    segments = [
        (lang, f"{random_text(rng, count, lang)} x {random_text(rng, 4, lang)}")
        for lang, count in lengths.items()
    ]
    text = "😀 " + " — 12. ".join(segment for _, segment in segments) + "!"
    prediction = (
        identify_languages(frame(spark, [(1, "ßö"), (2, text)], partitions=1), model)
        .filter("doc_id = 2")
        .first()
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert (prediction.lang_pred, prediction.score) == (
        "bb",
        pytest.approx(0.6, abs=0.02),
    )


def test_edge_case_rows(spark, model):
    rng = random.Random(25)
    long_text = f"{random_text(rng, 50_000, 'aa')} {random_text(rng, 150_000, 'cc')}"
    docs = [
        (1, None),
        (None, ""),
        (2, "12 ?! 😀"),
        (3, long_text),
        (3, long_text),
        (4, "º"),
    ]
    rows = identify_languages(
        with_conflicting_columns(frame(spark, docs, partitions=6)), model
    ).collect()
    assert {
        row.doc_id: (row.lang_pred, round(row.score, 2), bool(row.spans))
        for row in rows
    } == {
        **dict.fromkeys([1, None, 2], ("und", 0, False)),
        3: ("cc", 0.75, True),
        4: ("aa", 0, False),
    }
    assert len(rows) == 6 and preserves_conflicting_columns(rows)


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], "und"), ([(1, "bb")], "bb"), ([(2, "cc"), (3, "bb")], "bb")],
)
def test_insufficient_training_data(spark, labels, expected):
    docs = frame(spark, [(1, "word"), (2, ""), (3, "7")])
    model = fit_language_id(docs, frame(spark, labels, LABEL_SCHEMA))
    assert (
        identify_languages(docs.filter("doc_id = 1"), model).first().lang_pred
        == expected
    )
    assert identify_languages(docs.limit(0), model).collect() == []
