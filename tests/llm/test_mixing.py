"""Test apportionment against seat-by-seat allocation, and the sampled mixture against its plan."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from servery.llm.mixing import (
    sample_mixture,
    plan_mixture,
    sainte_lague,
    source_sizes,
    round_to_whole_documents,
    word_count,
)
from tests.llm.corpus import (
    frame,
    preserves_conflicting_columns,
    with_conflicting_columns,
)

DOCUMENT_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 60)), max_size=6),
    st.integers(0, 150),
)
def test_sainte_lague_allocates_seats_to_highest_quotients(parties, seats):
    quotients = [
        (-Fraction(votes, 2 * n + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for n in range(cap)
    ]
    expected = Counter(
        party for quotient, party in sorted(quotients)[:seats] if quotient
    )
    actual = sainte_lague(
        [Fraction(votes) for votes, _ in parties], seats, [cap for _, cap in parties]
    )
    assert actual == [expected[party] for party in range(len(parties))]


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    mixture = plan_mixture(
        {"a": 10, "b": 150, "c": 840, "d": 0, None: 50},
        {"a": 5, "b": 2, "c": 1, "d": 5},
        1000,
    )
    assert [share.target for share in mixture.shares] == [30, 450, 520, 0, 0]
    assert [
        share.target for share in plan_mixture({"a": 10}, {"a": 1}, tokens=99).shares
    ] == [30]
    with pytest.raises(ValueError):
        plan_mixture({"a": 1}, {"a": -1})


def test_shard_quotas_are_proportional_to_weights():
    mixture = plan_mixture(
        dict.fromkeys("abc", 10**12), {"a": 5, "b": 2, "c": 1}, shards=9
    )
    assert mixture.block_tokens == 2048
    quotas_by_shard = list(zip(*(share.quotas for share in mixture.shares)))
    assert max(map(sum, quotas_by_shard)) - min(map(sum, quotas_by_shard)) <= 1
    for quotas in quotas_by_shard:
        assert all(
            abs(quota - sum(quotas) * weight / 8) < 2
            for quota, weight in zip(quotas, (5, 2, 1))
        )


def test_sample_fills_every_quota_and_uses_tokens_evenly(wary_spark):
    rng = random.Random(4)
    rows = [
        (n, rng.choice(["hot", "hot", "hot", "b", None]), rng.randrange(200))
        for n in range(400)
    ]
    docs = frame(
        wary_spark, [*rows, (400, "tiny", 5), (401, "b", 9000)], DOCUMENT_SIZE_SCHEMA
    )
    mixture = plan_mixture(
        source_sizes(docs), {"hot": 1, "b": 2, None: 2, "tiny": 5}, shards=4, seed=3
    )
    assert mixture.block_tokens > 1
    sampled = sample_mixture(docs, mixture)
    spans = sampled.collect()
    for share in mixture.shares:
        source_spans = [row for row in spans if row.source == share.source]
        token_counts = Counter(
            (row.doc_id, token)
            for row in source_spans
            for token in range(row.first_token, row.end_token)
        )
        assert abs(token_counts.total() - share.target) <= mixture.block_tokens
        assert (
            len(token_counts) == min(share.size, token_counts.total())
            and max(token_counts.values()) - min(token_counts.values()) <= 1
        )
        if share.target == 3 * share.size:
            assert set(token_counts.values()) == {3}
        else:
            sampled_tokens = [
                sum(
                    row.end_token - row.first_token
                    for row in source_spans
                    if row.shard == n
                )
                for n in range(4)
            ]
            assert sampled_tokens == [
                quota * mixture.block_tokens for quota in share.quotas
            ]

    doc_counts = Counter(
        row.doc_id for row in round_to_whole_documents(sampled).collect()
    )
    for doc_id, _, size in rows:
        sampled_tokens = sum(
            row.end_token - row.first_token for row in spans if row.doc_id == doc_id
        )
        assert abs(doc_counts[doc_id] * size - sampled_tokens) < max(size, 1)
    assert Counter(sample_mixture(docs.repartition(5), mixture).collect()) == Counter(
        spans
    )


def test_different_seeds_sample_different_documents(spark):
    docs = frame(spark, [(n, "a", 10) for n in range(100)], DOCUMENT_SIZE_SCHEMA)
    plans = (
        plan_mixture({"a": 1000}, {"a": 1}, tokens=300, seed=seed) for seed in (1, 2)
    )
    first_ids, second_ids = (
        {
            row.doc_id
            for row in round_to_whole_documents(sample_mixture(docs, plan)).collect()
        }
        for plan in plans
    )
    assert len(first_ids) == len(second_ids) == 30 and len(first_ids & second_ids) < 20


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        frame(
            spark,
            [(1, "a", 4)] * 2 + [(None, "a", 4), (2, "a", None), (3, "b", 0)],
            DOCUMENT_SIZE_SCHEMA,
        )
    )
    assert source_sizes(docs) == {"a": 12, "b": 0}
    rows = round_to_whole_documents(
        sample_mixture(docs, plan_mixture(source_sizes(docs), {"a": 1, "b": 1}))
    ).collect()
    assert Counter(row.doc_id for row in rows) == {
        1: 2,
        None: 1,
    } and preserves_conflicting_columns(rows)
    empty_docs = docs.limit(0)
    assert (
        sample_mixture(empty_docs, plan_mixture(source_sizes(empty_docs), {})).collect()
        == []
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = frame(
        spark, enumerate([None, "", " \t\n\x0b\x0c\r", "a\x0bb\xa0c\x1fd  e"])
    )
    assert dict(texts.selectExpr("doc_id", word_count("text")).collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
    }
