"""Test shared postings against an in-memory count of the keys."""

import random
from collections import Counter

import numpy as np
import pytest

from servery.llm.postings import _pack_postings, find_shared_postings
from servery.llm.words import split_words, expand_run_lengths
from tests.llm.corpus import frame, physical_plan, random_text


@pytest.mark.parametrize(("fan_out", "exchanges"), [(1024, 1), (2, 3)])
def test_returns_exactly_the_postings_with_duplicate_keys(spark, fan_out, exchanges):
    def extract_word_postings(texts):
        words, counts = split_words(texts)
        text_indices, positions = expand_run_lengths(counts)
        return text_indices, words.hashes(), positions + 1

    rng = random.Random(48)
    texts = [f"{random_text(rng, 40)} everywhere" for _ in range(60)] + ["", None]
    postings = [
        (n, word, position)
        for n, text in enumerate(texts)
        for position, word in enumerate((text or "").split(), 1)
    ]
    word_counts = Counter(word for _, word, _ in postings)
    result = find_shared_postings(
        frame(spark, enumerate(texts), "owner bigint, text string"),
        extract_word_postings,
        0,
        fan_out,
    )
    assert physical_plan(result).count("Exchange") == exchanges
    expected = [
        (owner, position) for owner, word, position in postings if word_counts[word] > 1
    ]
    assert sorted(result.select("owner", "value").collect()) == expected


@pytest.mark.parametrize("fan", [10, 1000])
def test_postings_are_fixed_size_and_hot_key_does_not_skew_buckets(fan):
    keys = np.maximum(np.arange(300_000, dtype=np.uint64), 100_000)
    packed_rows = _pack_postings(
        keys, np.ones((len(keys), 2), np.int64), 0, 0, fan
    ).to_pylist()
    sizes = [len(row["keys"]) + len(row["payloads"]) for row in packed_rows]
    assert sum(sizes) == 24 * len(keys) and max(sizes) < 1.3 * sum(sizes) / fan
