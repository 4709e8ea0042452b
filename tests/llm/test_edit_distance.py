"""Test the bounded edit distance against a dynamic programming reference implementation."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from servery.llm import edit_distance as bit_parallel
from servery.llm.edit_distance import (
    edit_distance_upper_bound,
    pairs_within,
    within_edits,
)
from tests.llm.corpus import (
    edit_distance,
    apply_random_edits,
    frame,
    random_text,
    words,
)

CASE_SCHEMA = "a string, b string, edits int, expected boolean"


def find_mismatches(spark, cases):
    return (
        frame(spark, cases, CASE_SCHEMA)
        .filter(~within_edits("a", "b", "edits").eqNullSafe(F.col("expected")))
        .collect()
    )


def test_piecewise_alignment_never_underestimates_edit_distance():
    rng = random.Random(11)
    bases = [random_text(rng, 14) for _ in range(40)] + [
        " ".join(rng.choices(["a", "bb"], k=12)) for _ in range(40)
    ]
    pairs = [
        (base, apply_random_edits(rng, base, n % 6)) for n, base in enumerate(bases)
    ] + list(zip(bases, bases[1:]))
    pairs += [("one two three four five", "zero and one two four five"), ("a", "a b c")]
    assert all(
        edit_distance_upper_bound(a, b, 5)
        >= edit_distance(a, b)
        == edit_distance_upper_bound(a, b)
        for a, b in pairs
    )


@pytest.mark.parametrize(
    "letters", ["ab", "aeiouß 😀", "".join(map(chr, range(0x4E00, 0x9000)))], ids=len
)
@pytest.mark.parametrize("length", [0, 63, 64, 65, 128, 700])
def test_band_covers_every_alignment_within_threshold(letters, length):
    rng, pairs = random.Random(length), []
    for _ in range(60):
        base, extra = (
            "".join(rng.choices(letters, k=size))
            for size in (length, rng.randint(0, length // 4 + 1))
        )
        noisy = "".join(
            letter if rng.random() < 0.9 else rng.choice(["", "a", letter * 2])
            for letter in base
        )
        pairs += [
            (base, noisy),
            (base, extra + base),
            (base + extra, extra + base),
            (extra + noisy, base),
        ]
    # Also run each type of pair as its own batch, so the band is no wider than that type needs.
    for batch in (
        pairs,
        *(pairs[offset::4] for offset in range(4)),
        [(a, a) for a, _ in pairs],
    ):
        distances = [edit_distance_upper_bound(a, b) for a, b in batch]
        assert distances[0] == edit_distance(*batch[0])
        for slack in (-1, 0, 70):
            result = pairs_within(
                *map(pa.array, zip(*batch)),
                pa.array([distance + slack for distance in distances]),
            )
            assert result.to_pylist() == [slack >= 0] * len(batch)


def test_within_edits_is_exact_at_threshold(spark):
    rng = random.Random(15)
    bases = [random_text(rng, rng.randint(8, 20), lang) for lang in ("aa", "bb") * 30]
    bases += [" ".join(rng.choices(["a", "bb"], k=12)) for _ in range(60)]
    pairs = [
        (base, apply_random_edits(rng, base, n % 6)) for n, base in enumerate(bases)
    ] + list(zip(bases, bases[1:]))
    for first, second, third in zip(bases[::6], bases[1::6], bases[2::6]):
        pairs += [
            (f"{first} {second}", other)
            for other in (f"{second} {first}", f"{first} {third} {second}", second)
        ]
    pairs += [
        ("a", "a"),
        ("a", "a a"),
        ("a a a", "a a"),
        ("a b", "ab"),
        ("a", "a b c"),
        ("a b a", "a"),
    ]
    cases = []
    for a, b in pairs:
        distance = edit_distance(a, b)
        cases += [
            (*pair, distance + slack, slack == 0)
            for pair in ((a, b), (b, a))
            for slack in (0, -1)
        ]
    assert find_mismatches(spark, cases) == []


def test_million_character_texts_avoid_quadratic_time(spark):
    rng = random.Random(16)
    first = random_text(rng, 65_000)
    second = random_text(rng, 65_000)
    passage = random_text(rng, 500)
    edited_text = apply_random_edits(rng, f"new {first} {passage} {second} new", 50)
    cases = [
        (f"{first} {second}", edited_text, 5_000, True),
        (f"{first} kitten {second}", f"{first} sitting {second}", 2, False),
    ]
    assert len(find_mismatches(spark, cases)) == 0


def repeated_word_text(rng, vocabulary, min_repeats):
    return " ".join(
        word
        for word in vocabulary
        for _ in range(rng.randint(min_repeats, min_repeats * 11 // 10))
    )


def test_bounds_for_long_texts_do_not_change_result(spark):
    rng = random.Random(17)
    text = random_text(rng, 550, "bb")
    vocabulary = words(rng, 6, "bb")
    # Synthetic cases: a typo in every word, and long runs of repeated words.
    pairs = [(text, text.replace(" ", "q ") + "q")]
    pairs += [
        (
            repeated_word_text(rng, vocabulary, 110),
            repeated_word_text(
                rng, ["x", *vocabulary[:num_shared], *words(rng, 6 - num_shared)], 110
            ),
        )
        for num_shared in (0, 5)
    ]
    reference_rows = (
        frame(spark, pairs, "a string, b string")
        .selectExpr("a", "b", "levenshtein(a, b)")
        .collect()
    )
    cases = [
        (a, b, distance + slack, slack >= 0)
        for a, b, distance in reference_rows
        for slack in (-1, 0, distance)
    ]
    assert len(find_mismatches(spark, cases)) == 0


def test_long_texts_without_anchors_avoid_quadratic_time(spark):
    rng = random.Random(18)
    text = random_text(rng, 25_000)
    # Synthetic cases: a typo in every word, and long runs of repeated words.
    cases = [
        (text, text.replace(" ", "q "), len(text) // 5, True),
        (
            repeated_word_text(rng, ["kati", "mora"], 20_000),
            repeated_word_text(rng, ["tika", "nesu"], 20_000),
            40_000,
            False,
        ),
    ]
    assert len(find_mismatches(spark, cases)) == 0


def test_exits_early_when_texts_share_only_a_suffix(monkeypatch):
    rng = random.Random(19)
    original_next_column = bit_parallel._next_column
    calls = []
    suffix = random_text(rng, 200)[:400]
    pairs = [
        tuple(prefix + random_text(rng, 300)[:599] + suffix for prefix in "xy")
        for _ in range(40)
    ]
    monkeypatch.setattr(
        bit_parallel,
        "_next_column",
        lambda *args: calls.append(1) or original_next_column(*args),
    )
    assert (
        pairs_within(*map(pa.array, zip(*pairs)), pa.array([200] * 40)).to_pylist()
        == [False] * 40
    )
    assert len(calls) < 400


@pytest.mark.parametrize("letters", ["ab", "aeiouß 😀"], ids=len)
def test_edits_concentrated_in_prefix_are_counted_exactly(letters):
    rng, pairs = random.Random(20), []
    for _ in range(80):
        a, b, shared = (
            "".join(rng.choices(letters, k=rng.randint(*size_range)))
            for size_range in ((0, 200), (0, 200), (600, 800))
        )
        pairs += [
            (f"x{a}{shared}", f"y{b}{shared}"),
            (f"x{a}{shared}", f"y{shared}{b}"),
        ]
    distances = [edit_distance_upper_bound(a, b) for a, b in pairs]
    for slack in (-1, 0):
        result = pairs_within(
            *map(pa.array, zip(*pairs)),
            pa.array([distance + slack for distance in distances]),
        )
        assert result.to_pylist() == [slack == 0] * len(pairs)
