"""Test token alignment against a reference that encodes whole texts and compares tokens byte by byte."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from servery.llm import queries
from servery.llm.token_alignment import (
    ALIGNMENT_COLUMNS,
    Alignment,
    align_tokens,
    link_counts,
    score_links,
)
from servery.llm.tokenizer_pair import TokenizerFiles, TokenizerPair
from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    physical_plan,
    random_text,
    with_conflicting_columns,
)

# Synthetic inputs that exercise word boundaries: whitespace variants, contractions and special tokens.
PIECES = [
    *" \n\t\r\x00\x1f\x85\xa0   　﻿",
    " ",
    "  ",
    "'s",
    "'",
    "the",
    "ing",
    "A",
    "42",
    ".",
]
PIECES += ["é", "»", "…", "東京", "の", "😀", "<|endoftext|>", "<s>", "<unk>", "<0x41>"]


def tokenizer_paths():
    return [f"{os.environ['TOKENIZER_DIR']}/{name}" for name in queries.TOKENIZERS]


@cache
def whole_text_tokenizers():
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_paths()[1])


@pytest.fixture(scope="module")
def files():
    return TokenizerFiles.read(*tokenizer_paths())


@pytest.fixture(scope="module")
def pair(files):
    return TokenizerPair(files)


def brute_force(text):
    tokenizer_a, tokenizer_b = whole_text_tokenizers()
    if not text or "▁" in text:
        return {"ids_a": [], "ids_b": [], "links": [], "cuts": [], "groups": ""}
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text)
    lengths = list(map(len, encoding_a.tokens)), [
        1 if tokenizer_b.is_byte(n) else len(token_bytes(tokenizer_b, n)) for n in ids_b
    ]
    byte_to_token = [
        [token for token, length in enumerate(side) for _ in range(length)]
        for side in lengths
    ]
    links_by_byte = list(zip(*byte_to_token, strict=True))
    cuts = [
        links_by_byte[end - 1]
        for end in sorted(set(accumulate(lengths[0])) & set(accumulate(lengths[1])))
    ]
    token_ids = encoding_a.ids, ids_b
    groups = [
        "|".join(
            ",".join(map(str, ids[low + 1 : high + 1]))
            for ids, low, high in zip(token_ids, prev_cut, cut)
        )
        for prev_cut, cut in zip([(-1, -1), *cuts], cuts)
    ]
    return {
        "ids_a": token_ids[0],
        "ids_b": ids_b,
        "links": sorted(set(links_by_byte)),
        "cuts": cuts,
        "groups": ";".join(groups),
    }


def token_bytes(model, token_id):
    return model.id_to_piece(token_id).replace("▁", " ").encode()


def id_pairs(text):
    alignment = brute_force(text)
    return [
        (alignment["ids_a"][a], alignment["ids_b"][b]) for a, b in alignment["links"]
    ]


def brute_force_scores(texts):
    """Return the expected translation table and each text's `n_best` and `count_sum`."""
    pairs_by_text = list(map(id_pairs, texts))
    counts = Counter(ids for pairs in pairs_by_text for ids in pairs)
    max_counts = {id_b: count for (_, id_b), count in reversed(counts.most_common())}
    table = {ids: (count, count == max_counts[ids[1]]) for ids, count in counts.items()}
    return table, [
        (sum(table[ids][1] for ids in pairs), sum(table[ids][0] for ids in pairs))
        for pairs in pairs_by_text
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(PIECES), max_size=14).map("".join)
        | st.text(max_size=8),
        min_size=1,
    )
)
def test_batch_alignment_matches_per_text_alignment(pair, texts):
    alignment = Alignment(*next(pair.encode(pa.array(texts))))
    for index, text in enumerate(texts):
        for name, expected in brute_force(text).items():
            actual = getattr(alignment, name)[index].as_py()
            assert (
                [(pos["a"], pos["b"]) for pos in actual]
                if name in ("links", "cuts")
                else actual
            ) == expected


def test_handles_edge_case_rows(spark, files):
    rng = random.Random(42)
    texts = [
        None,
        "",
        " ",
        "a ▁ b",
        "twice",
        "twice",
        random_text(rng, 30_000, "bb"),
        "xyz" * 5000,
        " " * 3000,
    ]
    docs_df = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts])
    ).selectExpr("*", "1 AS links", "2 AS aligned")
    aligned_df = align_tokens(docs_df, files, list(ALIGNMENT_COLUMNS))
    actual = aligned_df.collect()
    assert Counter(row.text for row in actual) == Counter(
        texts
    ) and preserves_conflicting_columns(actual)
    for row in actual:
        expected = brute_force(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.sizes == (
            len(row.ids_a),
            len(row.ids_b),
            len(row.cuts),
            sum(row.tally.links),
        )
    assert "Exchange" not in physical_plan(aligned_df)
    assert score_links(align_tokens(frame(spark, []), files, ["tally"])).collect() == []


@pytest.mark.parametrize("frequent_pairs", [1, 200, 10**6])
def test_scores_are_independent_of_broadcast_limit(spark, files, frequent_pairs):
    rng = random.Random(43)
    texts = [random_text(rng, 60, lang) for lang in ("aa", "bb", "cc") * 4] + [
        None,
        "",
        "tied 😀",
        "tied 😀",
    ]
    aligned_df = align_tokens(
        with_conflicting_columns(frame(spark, [(None, text) for text in texts])),
        files,
        ["tally"],
    ).checkpoint()
    expected_table, expected_scores = brute_force_scores(texts)
    assert {
        (row.id_a, row.id_b): (row.links, row.is_best)
        for row in link_counts(aligned_df).collect()
    } == expected_table
    actual = score_links(aligned_df, frequent_pairs).collect()
    assert Counter(
        (row.text, (row.n_best, row.count_sum)) for row in actual
    ) == Counter(zip(texts, expected_scores))
    assert preserves_conflicting_columns(actual)


def test_query_matches_brute_force(spark, data_dir):
    input_dir = f"{data_dir}/sf0.001"
    ids, texts = zip(
        *sorted(
            queries.read_table(spark, input_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    expected = []
    for doc_id, alignment, scores in zip(
        ids, map(brute_force, texts), brute_force_scores(texts)[1]
    ):
        sizes = (len(alignment[name]) for name in ("ids_a", "ids_b", "cuts", "links"))
        expected.append(
            (
                doc_id,
                *sizes,
                *scores,
                hashlib.sha256(alignment["groups"].encode()).hexdigest(),
            )
        )
    assert sorted(queries.token_alignments(spark, input_dir).collect()) == expected


def test_query_returns_empty_digest_for_texts_without_tokens(spark, tmp_path):
    frame(spark, [(1, None), (2, ""), (3, "▁")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.token_alignments(spark, str(tmp_path)).collect()) == [
        (n, *[0] * 6, "") for n in (1, 2, 3)
    ]
