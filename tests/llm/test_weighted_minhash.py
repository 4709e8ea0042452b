"""Test weighted MinHash against exact all-pairs weighted Jaccard similarity."""

import math
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from servery.llm.queries import near_duplicates
from servery.llm.shared_shingles import shared_shingles
from servery.llm.weighted_minhash import (
    consistent_samples,
    drop_near_duplicates,
    near_duplicate_classes,
)
from servery.llm.words import salted_hash
from tests.llm.corpus import (
    apply_random_edits,
    expected_classes,
    frame,
    preserves_conflicting_columns,
    tokenize,
    random_text,
    with_conflicting_columns,
)

# All pairs of distinct texts with weighted Jaccard similarity >= 0.8. Each text is identified by its minimum doc_id.
SIMILAR_PAIRS_SQL = r"""
WITH texts AS (
    SELECT min(doc_id) AS id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM documents GROUP BY text
), shingles AS (
    SELECT id,
           hash(concat_ws(' ', w, lead(w) OVER t, lead(w, 2) OVER t, lead(w, 3) OVER t, lead(w, 4) OVER t)) AS shingle
    FROM (SELECT id, unnest(words) AS w, unnest(range(len(words))) AS place FROM texts)
    WINDOW t AS (PARTITION BY id ORDER BY place) QUALIFY place = 0 OR lead(w, 4) OVER t IS NOT NULL
), counts AS (
    SELECT id, shingle, count(*) AS repeats, count(*) OVER (PARTITION BY shingle) AS holders FROM shingles GROUP BY 1, 2
), weights AS MATERIALIZED (
    SELECT id, shingle, repeats * round(1024 * (1 + ln((1 + n) / (1 + holders)))) AS weight,
           sum(weight) OVER (PARTITION BY id) AS total
    FROM counts, (SELECT count(*) AS n FROM texts)
    QUALIFY holders > 1 AND 5 * sum(if(holders > 1, weight, 0)) OVER (PARTITION BY id) >= 4 * total
)
SELECT a.id, b.id FROM weights a JOIN weights b ON a.shingle = b.shingle AND a.id < b.id
GROUP BY a.id, b.id, a.total, b.total HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.total + b.total)
"""


def shingles(text):
    words = tokenize(text)
    return Counter(
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    )


def brute_force(docs):
    term_freqs = {text or "": shingles(text) for _, text in docs}
    doc_freqs = Counter(shingle for tf in term_freqs.values() for shingle in tf)
    idf = {
        shingle: round(1024 * (1 + math.log((1 + len(term_freqs)) / (1 + n))))
        for shingle, n in doc_freqs.items()
    }
    weights = {
        text: Counter({shingle: n * idf[shingle] for shingle, n in tf.items()})
        for text, tf in term_freqs.items()
    }

    def meets_threshold(a, b):
        overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
        return overlap and 5 * overlap >= 4 * (a.total() + b.total() - overlap)

    return expected_classes(
        docs,
        lambda a, b: meets_threshold(weights[a], weights[b])
        or meets_threshold(term_freqs[a], term_freqs[b]),
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(9)
    footer = random_text(rng, 60)
    long_text = random_text(rng, 30_000)
    texts = [f"{random_text(rng, 10)} {footer}" for _ in range(30)] + [
        long_text,
        apply_random_edits(rng, long_text, 40),
        long_text[:100_000],
    ]
    for length in (60, 150, 400):
        base = random_text(rng, length)
        texts += [
            base,
            base.upper(),
            *(apply_random_edits(rng, base, n % 8) for n in range(25)),
            base + " " + base,
        ]
        for _ in range(8):
            texts.append(base := apply_random_edits(rng, base, 2))
    texts += [
        None,
        "",
        "!!",
        "??",
        "one two",
        "One, two!",
        "one two three",
        "la " * 50,
        "la " * 55,
        "la " * 90,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[0]),
        (None, texts[1]),
        (None, "nameless"),
        (2, "same id"),
    ]


def test_sample_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    terms = np.arange(600, dtype=np.uint64)
    seeds = salted_hash(np.arange(4000, dtype=np.uint64), 1)
    a = rng.lognormal(5, 1.5, 600)
    for noise in (0.1, 0.5, 2):
        b = a * rng.lognormal(0, noise, 600)
        collisions = consistent_samples(terms, a, seeds) == consistent_samples(
            terms[:49:-1], b[:49:-1], seeds
        )
        b[:50] = 0
        assert collisions.mean() == pytest.approx(
            np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
        )


@pytest.mark.parametrize("partitions", [1, 9])
def test_shared_shingles_are_exactly_those_in_multiple_texts(spark, docs, partitions):
    term_freqs = [shingles(text) for text in {text for _, text in docs}]
    doc_freqs = Counter(shingle for tf in term_freqs for shingle in tf)
    lengths_and_freqs = [(tf.total(), tf) for tf in term_freqs]
    expected = Counter(
        (length, n, doc_freqs[shingle])
        for length, tf in lengths_and_freqs
        for shingle, n in tf.items()
        if doc_freqs[shingle] > 1
    )
    texts_df = frame(
        spark,
        enumerate({text for _, text in docs}),
        "owner bigint, text string",
        partitions,
    )
    result_df = shared_shingles(texts_df, 5, 0).selectExpr(
        "length", "repeats", "count(*) OVER (PARTITION BY shingle)"
    )
    assert Counter(result_df.collect()) == expected


def test_classes_match_all_pairs_comparison(wary_spark, docs):
    actual = near_duplicate_classes(frame(wary_spark, docs)).collect()
    assert Counter(row[:3] for row in actual) == Counter(brute_force(docs))
    linked_rows = [row for row in actual if row.verified_links]
    assert linked_rows and {(row.linked_to, row.class_id) for row in linked_rows} <= {
        row[:2] for row in linked_rows
    }
    assert all(row.verified_links < row.class_size for row in actual)


def test_large_near_duplicate_class_is_not_split(spark):
    rng = random.Random(31)
    base = random_text(rng, 200).split()
    # Synthetic data: each copy has three words replaced, so its Jaccard similarity to the base is at least 0.85.
    edit_positions = [rng.sample(range(200), 3) for _ in range(150)]
    copies = [
        [f"new{n}" if pos in positions else word for pos, word in enumerate(base)]
        for n, positions in enumerate(edit_positions)
    ]
    texts = [
        *map(" ".join, [base, *copies]),
        f"{' '.join(base[:170])} {random_text(rng, 30)}",
    ]
    actual = near_duplicate_classes(frame(spark, enumerate(texts))).collect()
    assert Counter(row.class_id for row in actual) == {0: 151, 151: 1}


def test_recall_on_full_corpus(spark, data_dir, record_property):
    input_dir = f"{data_dir}/sf0.1"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{input_dir}/documents.parquet").create_view(
            "documents"
        )
        pairs = connection.sql(SIMILAR_PAIRS_SQL).fetchall()
    classes = dict(
        near_duplicates(spark, input_dir).select("doc_id", "class_id").collect()
    )
    true_positives = sum(classes[a] == classes[b] for a, b in pairs)
    record_property("joined", f"{true_positives} of {len(pairs)}")
    assert true_positives >= 0.99 * len(pairs) > 0


def test_deduplicates_to_one_row_per_class(spark, docs):
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(frame(spark, docs))
    ).collect()
    class_counts = Counter((class_id, size) for _, class_id, size in brute_force(docs))
    expected = Counter(
        class_id
        for (class_id, size), num_rows in class_counts.items()
        for _ in range(num_rows // size)
    )
    assert Counter(
        row.doc_id for row in deduplicated
    ) == expected and preserves_conflicting_columns(deduplicated)
    assert {(row.doc_id, row.text) for row in deduplicated} <= set(docs)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert drop_near_duplicates(frame(spark, rows)).collect() == rows
