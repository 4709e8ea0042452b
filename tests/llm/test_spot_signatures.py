"""Test spot signatures against a reference implementation that builds each word chain individually."""

import random
from collections import Counter
from itertools import groupby, product

import pytest

from servery.llm import spot_signatures
from servery.llm.spot_signatures import (
    SpotSigsSettings,
    compare_texts,
    fingerprint_documents,
    pruned_jaccard,
    signatures,
    similar_documents,
)
from tests.llm.corpus import (
    apply_random_edits,
    expected_classes,
    frame,
    preserves_conflicting_columns,
    tokenize,
    random_text,
    with_conflicting_columns,
    words,
)


def make_article(rng, num_words):
    return " ".join(
        rng.choice(["the", "of", "The", "und", word, word, word, word])
        for word in words(rng, num_words)
    )


def expected_signatures(text, settings=SpotSigsSettings()):
    tokens = tokenize(text)
    runs = [
        list(run)
        for _, run in groupby(
            range(len(tokens)), lambda pos: tokens[pos] in settings.anchors
        )
    ]
    anchor_runs = (
        run
        for run in runs
        if tokens[run[0]] in settings.anchors or len(run) > settings.max_gap
    )
    anchor_positions = [pos for run in anchor_runs for pos in run] or range(len(tokens))
    following = {
        pos: [word for word in tokens[pos + 1 :] if word not in settings.anchors]
        for pos in anchor_positions
    }
    return {
        (
            tokens[pos],
            *following[pos][settings.distance - 1 :: settings.distance][
                : settings.chain
            ],
        )
        for pos in anchor_positions
    }


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 1.0


@pytest.mark.parametrize(
    ("spots", "threshold"),
    [(SpotSigsSettings(), 0), (SpotSigsSettings(("the",), 2, chain=3, max_gap=4), 0.7)],
)
def test_jaccard_is_exact_unless_pruned_by_length(spark, spots, threshold):
    rng = random.Random(6)
    base = make_article(rng, 80)
    texts = [
        None,
        "",
        "?!",
        "the",
        "the of",
        "one two three",
        "One, two; four",
        base,
        base[:200],
        apply_random_edits(rng, base, 5),
    ]
    pairs_df = frame(spark, product(texts, texts), "a string, b string")
    signatures_df = pairs_df.selectExpr(
        "*", f"{signatures('a', spots)} AS x", f"{signatures('b', spots)} AS y"
    )
    for a, b, size, similarity in signatures_df.selectExpr(
        "a", "b", "size(x)", pruned_jaccard("x", "y", threshold)
    ).collect():
        x = expected_signatures(a, spots)
        y = expected_signatures(b, spots)
        assert size == len(x)
        assert similarity == (
            jaccard(x, y)
            if min(len(x), len(y)) >= threshold * max(len(x), len(y))
            else 0
        )


def test_fingerprint_ignores_boilerplate_without_stopwords(spark):
    text = "The cat sat on the warm mat all day."
    long_text = make_article(random.Random(7), 200_000)
    texts = [
        text,
        f"Home | Login | Cart\n{text.upper()}\nImprint",
        None,
        "",
        long_text,
        long_text,
        long_text + " the very end",
    ]
    actual = (
        fingerprint_documents(with_conflicting_columns(frame(spark, enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    fingerprints = [row.fingerprint for row in actual]
    assert [fingerprints.index(fp) for fp in fingerprints] == [
        0,
        0,
        2,
        2,
        4,
        4,
        6,
    ] and preserves_conflicting_columns(actual)


def test_shared_footer_does_not_determine_fingerprint_and_low_similarity_is_exact(
    spark,
):
    rng = random.Random(9)
    footer = "Subscribe to our newsletter"
    a, b = (f"{random_text(rng, 2000)} {footer}" for _ in range(2))
    pairs_df = frame(
        spark,
        [(a, b), (a, footer), (a, footer), (None, "")],
        "text string, other string",
    )
    actual = compare_texts(with_conflicting_columns(pairs_df), ["other"]).collect()
    assert len(actual) == 4 and preserves_conflicting_columns(actual)
    for row in actual:
        assert (row.fingerprint == row.other_fingerprint) == (row.text is None)
        assert (
            row.near_other
            == jaccard(expected_signatures(row.text), expected_signatures(row.other))
            > 0
        )
    assert compare_texts(pairs_df.limit(0), ["other"]).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_classes_match_all_pairs_comparison(spark, threshold):
    rng = random.Random(8)
    footer = make_article(rng, 12)
    bases = [f"{make_article(rng, length)} {footer}" for length in (3, 20, 40, 80, 150)]
    docs = list(
        enumerate(
            apply_random_edits(rng, base, num_edits)
            for base in bases
            for num_edits in range(12)
        )
    )
    docs += [
        docs[0],
        (None, bases[4]),
        (None, "only this"),
        (70, None),
        (71, ""),
        (72, "..."),
    ]
    signature_sets = {text or "": expected_signatures(text) for _, text in docs}
    expected = expected_classes(
        docs, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= threshold
    )
    actual = similar_documents(
        with_conflicting_columns(frame(spark, docs)), threshold
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(expected)


def test_dissimilar_candidates_are_pruned_before_intersection(spark, monkeypatch):
    rng = random.Random(33)
    base = words(rng, 300)
    # Synthetic data: each text contains two thirds of the passages, so no signature is rare.
    passages = [
        " ".join(f"the {word} {word}" for word in base[pos : pos + 5])
        for pos in range(0, 300, 5)
    ]
    texts = [" ".join(rng.sample(passages, 40)) for _ in range(30)]
    original_similar_groups = spot_signatures.similar_groups

    def fail_on_intersection(buckets, items, similar, **options):
        assert "array_intersect(" in similar
        failing_predicate = similar.replace(
            "array_intersect(", "IF(raise_error('intersected') IS NULL, "
        )
        return original_similar_groups(buckets, items, failing_predicate, **options)

    monkeypatch.setattr(spot_signatures, "similar_groups", fail_on_intersection)
    assert {
        row.class_size
        for row in similar_documents(frame(spark, enumerate(texts))).collect()
    } == {1}


def test_handles_empty_input(spark):
    assert (
        similar_documents(frame(spark, [])).collect()
        == fingerprint_documents(frame(spark, [])).collect()
        == []
    )
