"""Test periodic run detection against a brute-force search over every period and word position."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servery.llm.periodic_runs import (
    RunRule,
    find_periodic_runs,
    scan_lags,
    stable_segments,
)
from servery.llm.queries import periodic_run_report
from servery.llm.words import offsets
from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    physical_plan,
    random_text,
    with_conflicting_columns,
)


def brute_force_runs(words, rule=RunRule()):
    smallest_period = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        match_mask = "".join("01"[a == b] for a, b in zip(words, words[period:]))
        for match in re.finditer("1+", match_mask):
            if len(match[0]) + period >= max(rule.min_words, rule.min_repeats * period):
                smallest_period.setdefault(
                    (match.start(), len(match[0]) + period), period
                )
    return sorted(
        ((*span, period) for span, period in smallest_period.items()),
        key=lambda run: run[::2],
    )


def collapsed(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_positions)


def ascii_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def detect_runs(texts, rule=RunRule()):
    words = np.array(sum(texts, []), np.int32)
    boundaries = offsets([len(text) for text in texts])
    return list(
        map(
            tuple,
            scan_lags(words, stable_segments(words, boundaries, rule), rule).T.tolist(),
        )
    )


nested_repeats = st.recursive(
    st.lists(st.integers(0, 4), max_size=4),
    lambda inner: st.builds(
        lambda prefix, unit, repeats: (prefix + unit * repeats)[:300],
        inner,
        inner,
        st.integers(1, 6),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(nested_repeats, max_size=3),
    st.sampled_from([RunRule(), RunRule(3, 1), RunRule(5, 12)]),
)
def test_runs_match_brute_force_and_never_cross_text_boundaries(texts, rule):
    texts_with_offsets = zip(offsets([len(text) for text in texts]), texts)
    expected = [
        (offset + start, *rest)
        for offset, text in texts_with_offsets
        for start, *rest in brute_force_runs(text, rule)
    ]
    assert detect_runs(texts, rule) == expected


def test_splitting_repeats_until_only_frequent_words_remain():
    # Word 1 is frequent in the full text, but not in either segment after splitting on the single 9.
    words = np.array([1, 2, 2, 2, 1, 2, 2, 2, 9, 1, 3, 4, 3, 4, 3, 4, 3, 4, 1])
    assert stable_segments(words, np.array([0, len(words)]), RunRule()).T.tolist() == [
        [10, 8]
    ]


def test_detects_runs_when_text_splits_one_word_at_a_time():
    sliding_windows = [
        word for start in range(20_000) for word in range(start, start + 4)
    ]
    words = sliding_windows[:40_000] + [30_000] * 6 + sliding_windows[40_000:]
    assert detect_runs([words]) == [(40_000, 6, 1)]


def test_edge_case_rows(spark):
    rng = random.Random(41)
    texts = [
        None,
        "",
        " \t\n",
        "a a a a a",
        "a\ta\na\x0ba\x0ca\ra ",
        "a A a A a A a",
        "é é " * 6,
        "x\x1fx " * 7,
    ]
    texts += [
        f"{random_text(rng, 9)} {f'{random_text(rng, n)} ' * 5} no no no no no no no {random_text(rng, 3)}"
        for n in range(1, 9)
    ]
    texts += [("ha " * 6 + "! ") * 4 + "ha ha"] * 2
    docs = with_conflicting_columns(frame(spark, [(None, text) for text in texts]))
    result = find_periodic_runs(docs.selectExpr("*", "1 AS runs"))
    rows = result.collect()
    assert Counter(row.text for row in rows) == Counter(
        texts
    ) and preserves_conflicting_columns(rows)
    for row in rows:
        words = ascii_words(row.text)
        assert (row.runs, row.collapsed) == (
            brute_force_runs(words),
            collapsed(words, row.runs),
        )
    assert "Exchange" not in physical_plan(result)
    assert find_periodic_runs(frame(spark, [])).collect() == []


def test_very_long_texts(spark):
    passage = " ".join(f"w{n}" for n in range(100_000))
    result = find_periodic_runs(
        frame(spark, [(1, "la " * 1_000_000), (2, f"{passage} " * 5)])
    )
    assert sorted(result.select("doc_id", "runs", "collapsed").collect()) == [
        (1, [(0, 1_000_000, 1)], "la"),
        (2, [(0, 500_000, 100_000)], passage),
    ]


def test_report_selects_earliest_run_with_most_repeats(spark):
    docs = [
        (1, "a b " * 4 + "c d e " * 6 + "f " * 6),
        (2, "no run"),
        (3, "a b c " * 4 + "a"),
    ]
    report = periodic_run_report(frame(spark, docs)).drop(
        "runs_sha256", "collapsed_sha256"
    )
    assert sorted(report.collect()) == [
        (1, 3, 8, 18, 3, 6000),
        (2, 0, None, None, None, None),
        (3, 1, 0, 13, 3, 4333),
    ]


def test_rejects_min_repeats_of_two(spark):
    with pytest.raises(ValueError):
        find_periodic_runs(frame(spark, []), RunRule(min_repeats=2))
