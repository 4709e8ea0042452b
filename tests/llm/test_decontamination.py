"""Test the prefix-filtered join against a brute-force scan of every window in every document."""

import math
import random
import re
from fractions import Fraction

import pytest

from servery.llm import frames
from servery.llm.decontamination import find_contamination
from tests.llm.corpus import (
    apply_random_edits,
    frame,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def runs(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def brute_force(text, items, containment, passage_words, max_shift):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in items
        if tokenize(item_text)
    ):
        for passage in runs(
            item_words, min(len(item_words), passage_words or len(item_words))
        ):
            ngram_size = min(len(passage), 5)
            passage_ngrams, doc_ngrams = runs(passage, ngram_size), runs(
                words, ngram_size
            )
            min_matches = math.ceil(Fraction(str(containment)) * len(passage_ngrams))
            shift = len(passage_ngrams) if max_shift is None else max_shift
            for start in range(
                max(len(doc_ngrams) - len(passage_ngrams), 0) + 1
                if len(doc_ngrams) >= min_matches
                else 0
            ):
                window = doc_ngrams[start : start + len(passage_ngrams)]
                if (
                    sum(
                        ngram in window[max(i - shift, 0) : i + shift + 1]
                        for i, ngram in enumerate(passage_ngrams)
                    )
                    >= min_matches
                ):
                    hit_positions.update(
                        range(start, start + len(window) + ngram_size - 1)
                    )
                    matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def outcome(row):
    assert all(left.end < right.start for left, right in zip(row.spans, row.spans[1:]))
    hit_positions = [
        position for span in row.spans for position in range(span.start, span.end)
    ]
    assert (row.n_hit, row.contaminated) == (len(hit_positions), bool(hit_positions))
    return row.n_words, hit_positions, row.item_ids


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    items = [
        (n, random_text(rng, length))
        for n, length in enumerate([1, 3, 7, 10, 11, 30, 45])
    ]
    items += [
        (7, items[5][1]),
        (7, "la la la la la la la la la la la la"),
        (None, random_text(rng, 12)),
        (8, None),
        (9, "?"),
    ]
    texts = [random_text(rng, 40), "la " * 9, "la " * 30]
    for _, item in items[:-2]:
        tokens = item.split()
        for leak in (
            item,
            item.upper().replace(" ", ",\n"),
            " ".join(tokens[1:]),
            " ".join(tokens[9:] + tokens[:9]),
        ):
            texts += [
                leak,
                f"{random_text(rng, 15)} {leak} {random_text(rng, 3)} {apply_random_edits(rng, item, 1)}",
            ]
    return list(enumerate(texts)), items


@pytest.mark.parametrize("setting", [(1, 10, 0), (0.8, None, None), (0.5, 20, 2)])
def test_matches_brute_force(spark, corpus, setting):
    docs, items = corpus
    rows = find_contamination(
        frame(spark, docs), frame(spark, items, ITEM_SCHEMA), *setting
    ).collect()
    assert {row.doc_id: outcome(row) for row in rows} == {
        n: brute_force(text, items, *setting) for n, text in docs
    }


def test_edge_case_rows_with_benchmark_too_large_to_broadcast(wary_spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    items = [(1, "École one two"), (1, "École one two"), (2, "a_b c")]
    long_text = "filler " * 200_000 + "École ONE-two"
    docs = [
        (1, None),
        (2, ""),
        (None, "A B\x00C"),
        (None, "A B\x00C"),
        (3, "école one two"),
        (3, long_text),
        (4, "a b cé"),
    ]
    rows = find_contamination(
        with_conflicting_columns(frame(wary_spark, docs)),
        frame(wary_spark, items, ITEM_SCHEMA),
        1,
        10,
        0,
    ).collect()
    assert len(rows) == len(docs) and preserves_conflicting_columns(rows)
    assert {row.text: outcome(row) for row in rows} == {
        text: brute_force(text, items, 1, 10, 0) for _, text in docs
    }


def test_empty_tables(spark):
    docs = frame(spark, [(1, "a b")])
    items = frame(spark, [(1, "a b")], ITEM_SCHEMA)
    assert [
        outcome(row) for row in find_contamination(docs, items.limit(0)).collect()
    ] == [(2, [], [])]
    assert find_contamination(docs.limit(0), items).collect() == []
