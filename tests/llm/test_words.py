"""Tests for the vectorised tokenizer and training data sampling."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from servery.llm.training import SampleLimit, labelled_sample
from servery.llm.words import chunk_slices, split_words
from tests.llm.corpus import frame, random_text

WORD = re.compile(r"[0-9A-Za-zÀ-῿Ⰰ-⿿぀-\U0001efff\U00020000-\U0010ffff]+")


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab1Z \n.é\xa0—。語😀\x00", max_size=40), min_size=1, max_size=6)
)
def test_split_words_matches_regex_and_hashes_one_to_one(texts):
    words, counts = split_words(pa.array(texts, pa.string()))
    actual = [
        words.data[start : start + length].decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    assert actual == [word for text in texts for word in WORD.findall(text)]
    assert counts.tolist() == [len(WORD.findall(text)) for text in texts]
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


def test_long_word_hash_depends_on_every_byte():
    word = "a" * 50
    words, _ = split_words(
        pa.array(
            [
                word,
                *(word[:pos] + "b" + word[pos + 1 :] for pos in range(50)),
                word + "a",
            ]
        )
    )
    assert len(np.unique(words.hashes())) == 52


def test_chunks_cover_all_texts_and_isolate_oversized_text():
    texts = pa.array(["aaa", "bbb", "c" * 100, "", "d"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 10)] == [
        (0, 2),
        (2, 3),
        (3, 5),
    ]


def test_balanced_sample_respects_limits_and_retains_minority_class(spark):
    rng = random.Random(1)
    docs_df = frame(
        spark, [(n, random_text(rng, 10)) for n in range(400)] + [(400, "long " * 9000)]
    )
    labels_df = frame(
        spark, [(n, int(n % 80 == 0)) for n in range(401)], "doc_id bigint, label int"
    )
    texts, labels = labelled_sample(
        docs_df, labels_df, SampleLimit(rows=40, text_bytes=9000), balanced=True
    )
    assert (len(texts), sum(labels)) == (39, 5)
    assert labelled_sample(
        docs_df.repartition(7), labels_df, SampleLimit(40, 9000), balanced=True
    ) == (texts, labels)


def test_sample_handles_nulls_duplicates_and_conflicting_labels(spark):
    docs_df = frame(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, None), (None, "c"), (3, "d"), (4, "b")],
    )
    labels_df = frame(
        spark,
        [(1, 0), (1, 1), (2, 0), (None, 1), (3, None), (4, 1), (5, 1)],
        "doc_id bigint, label int",
    )
    texts, labels = labelled_sample(docs_df, labels_df, SampleLimit(), balanced=False)
    assert sorted(zip(texts.to_pylist(), labels)) == [("", 0), ("b", 1)]
