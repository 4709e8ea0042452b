"""Test the column-wise suffix sort against a naive sort, and substring removal against a brute-force window scan."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servery.llm import queries, repeated_substrings
from servery.llm.collection_bwt import END_MARKER, collection_bwt, suffix_array
from servery.llm.minimizers import split_into_fragments
from servery.llm.repeated_substrings import remove_repeated_substrings
from servery.llm.words import offsets
from tests.llm.corpus import (
    apply_random_edits,
    frame,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
)


def corpus_strategy(max_length):
    return st.lists(
        st.text("ab\x00é", max_size=max_length).map(str.encode), min_size=1, max_size=8
    )


def brute_force(texts, window=100):
    """Return the expected (n_bytes, spans, kept) for each text, processing the texts in input order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                len(data),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return results


@settings(max_examples=100, deadline=None, database=None)
@given(corpus_strategy(10), st.sampled_from([3, 7, 1000]))
def test_bwt_lcp_and_suffix_array_match_naive_sort(
    tmp_path_factory, strings, block_size
):
    scratch_dir = tmp_path_factory.mktemp("rounds")
    string_offsets = offsets([len(string) for string in strings])
    bwt, lcp = collection_bwt(
        np.frombuffer(b"".join(strings), np.uint8),
        string_offsets,
        f"file:{scratch_dir}",
        block_size,
    )
    suffixes = sorted(
        (string[pos:], n, pos)
        for n, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    assert bwt.tolist() == [
        strings[n][pos - 1] if pos else END_MARKER for _, n, pos in suffixes
    ]
    assert lcp.tolist() == [0] + [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert suffix_array(bwt, string_offsets).tolist() == [
        string_offsets[n] + pos for _, n, pos in suffixes
    ]
    assert not any(scratch_dir.iterdir())


@settings(deadline=None, database=None)
@given(
    corpus_strategy(40), st.integers(1, 4), st.sampled_from([(8, 8), (14, 8), (20, 11)])
)
def test_fragments_cover_each_window_once_and_identical_windows_share_anchor(
    strings, repeats, sizes
):
    (window, width), texts = sizes, [string * repeats for string in strings]
    positions = []
    anchors_by_window = defaultdict(set)
    for text_index, start, num_windows, anchor, _ in zip(
        *split_into_fragments(texts, window, width)
    ):
        for pos in range(start, start + num_windows):
            positions.append((text_index, pos))
            anchors_by_window[texts[text_index][pos : pos + window]].add(anchor)
    assert positions == [
        (n, pos)
        for n, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


@pytest.mark.parametrize(("window", "crowd"), [(100, 1024), (12, 4), (300, 1024)])
def test_removed_bytes_match_brute_force(wary_spark, window, crowd):
    rng = random.Random(44)
    passage = random_text(rng, 60, "bb")
    base = random_text(rng, 400, "cc")
    texts = [
        f"{random_text(rng, n)} {passage[n:]} {random_text(rng, 9)}" for n in range(12)
    ]
    texts += [
        base,
        base,
        *(apply_random_edits(rng, base, n) for n in range(1, 30, 4)),
        passage[:50],
        passage[50:],
    ]
    texts += [
        "x" * (window - 1),
        "y" * window,
        "z" * (window + 1),
        "ab" * (window // 2 + 1),
        "😀" * 400,
    ]
    texts += [
        f"{(repeated := random_text(rng, 50))} {random_text(rng, 5)} {repeated}",
        "".join(rng.choices("01", k=3000)),
    ]
    rng.shuffle(texts)
    result_df = remove_repeated_substrings(
        frame(wary_spark, enumerate(texts)), window, crowd
    )
    assert [row[2:] for row in sorted(result_df.collect())] == brute_force(
        texts, window
    )


def test_phrase_shared_by_all_documents_does_not_skew_anchors(spark):
    rng = random.Random(45)
    rows = [
        (n, n, 0, f"{random_text(rng, 12)} {'=' * 70} {random_text(rng, 12)}".encode())
        for n in range(300)
    ]
    segments_df = frame(
        spark, rows, "doc_id bigint, owner bigint, start bigint, bytes binary"
    )
    fragments = repeated_substrings._distinct_fragments(
        segments_df, 100, 32, crowd=20
    ).collect()
    assert max(Counter(row.anchor for row in fragments).values()) <= 20


def test_handles_edge_case_rows(spark):
    rng = random.Random(46)
    shared_text = random_text(rng, 30)
    long_text = random_text(rng, 300_000)
    docs = [
        (None, shared_text),
        (-5, None),
        (0, ""),
        (1, f"a {shared_text}"),
        (2, long_text),
        (2**40, long_text[-9000:] + "\x00" * 9000),
    ]
    expected = dict(zip(dict(docs), brute_force(text for _, text in docs)))
    docs_df = with_conflicting_columns(frame(spark, docs + docs[:2])).selectExpr(
        "*", "1 AS kept", "2 AS owner"
    )
    actual = remove_repeated_substrings(docs_df).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(docs + docs[:2])
    assert all(
        (row.n_bytes, row.spans, row.kept) == expected[row.doc_id] for row in actual
    )
    assert preserves_conflicting_columns(actual) and {row.owner for row in actual} == {
        2
    }
    assert remove_repeated_substrings(frame(spark, [])).collect() == []


def test_shared_passage_is_retained_once_across_texts_with_same_id(spark):
    passage = random_text(random.Random(47), 30)
    result_df = remove_repeated_substrings(
        frame(spark, [(7, f"{n}{passage}{n}") for n in range(3)])
    )
    assert sorted(len(row.kept) for row in result_df.collect()) == [
        2,
        2,
        len(passage) + 2,
    ]


def test_query_matches_brute_force(spark, data_dir):
    input_dir = f"{data_dir}/sf0.01"
    ids, texts = zip(
        *sorted(
            queries.read_table(spark, input_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in zip(ids, brute_force(texts))
    ]
    assert sorted(queries.repeated_substrings(spark, input_dir).collect()) == expected
