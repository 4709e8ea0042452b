"""Tests for the predefined queries and the pipeline, on the provided corpus and a small edge-case corpus."""

import random
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest

import corpus_pipeline
from servery.llm import queries
from tests.llm.corpus import (
    apply_random_edits,
    frame,
    preserves_conflicting_columns,
    random_text,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def sql(input_dir, statement):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark"):
        connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).fetchall()


@pytest.mark.parametrize(
    ("job", "truth", "column", "fold", "least"),
    [
        (queries.toxicity_scores, "toxic FROM labels", "predicted", (4, 2), 0.97),
        (queries.quality_scores, "quality FROM labels", "predicted", (3, 1), 0.99),
        (queries.document_languages, "lang FROM documents", "lang_pred", (3, 1), 0.99),
    ],
)
def test_held_out_accuracy(spark, data_dir, job, truth, column, fold, least):
    input_dir = f"{data_dir}/sf0.1"
    rows = job(spark, input_dir).collect()
    labels = dict(sql(input_dir, f"SELECT doc_id, {truth}"))
    assert sorted((row.doc_id,) for row in rows) == sql(
        input_dir, "SELECT doc_id FROM documents ORDER BY 1"
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1])
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row[column] == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= least * len(is_correct)


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, folder, tmp_path):
    docs_df, labels_df = (
        queries.read_table(spark, folder, name) for name in ("documents", "labels")
    )
    docs_df.selectExpr("doc_id", "text", "'xx' AS lang").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label_expr = f"IF({queries.TOXICITY_HELD_OUT}, 1 - toxic, toxic) AS toxic"
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    before_df, after_df = (
        queries.toxicity_scores(spark, path).select("doc_id", "score")
        for path in (folder, str(tmp_path))
    )
    assert dict(after_df.collect()) == pytest.approx(
        dict(before_df.collect()), abs=1e-5
    )


def test_contamination_matches_reference_sql(spark, folder):
    actual = queries.benchmark_contamination(spark, folder).drop("spans").collect()
    assert sorted(actual) == sorted(sql(folder, queries.BENCHMARK_CONTAMINATION_SQL))
    assert any(row.contaminated for row in actual)


def test_source_mixture_meets_targets_within_tolerance(spark, folder):
    rows = queries.source_mixture(spark, folder).collect()
    texts = dict(sql(folder, "SELECT doc_id, text FROM documents"))
    assert sorted((row.doc_id, row.size) for row in rows) == sorted(
        (n, len(text.split())) for n, text in texts.items()
    )
    assert all(0 <= row.taken <= 3 * row.size for row in rows)
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source, row.source_size, row.target].append(row)
    assert sum(target for *_, target in by_source) == pytest.approx(
        sum(row.size for row in rows)
    )
    for (_, size, target), source_rows in by_source.items():
        assert sum(row.size for row in source_rows) == size
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.005)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b c", "s")] * 2 + [(None, "d e", "s"), (None, None, None)]]
)
def test_source_mixture_preserves_duplicate_rows_and_null_ids(spark, tmp_path, rows):
    frame(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = (
        queries.source_mixture(spark, str(tmp_path)).select("doc_id", "taken").collect()
    )
    assert Counter(actual) == Counter(
        (doc_id, len((text or "").split())) for doc_id, text, _ in rows
    )


def test_manifest_covers_all_documents_with_balanced_shards(spark, folder):
    rows = queries.document_shards(spark, folder).collect()
    texts = sql(folder, "SELECT doc_id, encode(text) FROM documents")
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text) + 16, zlib.crc32(text)) for n, text in texts
    )
    assert {(row.shard, row.slot) for row in rows} == {
        (n % 40, n // 40) for n in range(len(texts))
    }


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus: IDs below 100 are clean, 1xx low quality, 2xx (near-)duplicates, 300 contaminated."""
    rng = random.Random(26)
    corpus_dir = str(tmp_path_factory.mktemp("planted"))
    benchmark_text = random_text(rng, 30)
    texts = {n: random_text(rng, 20_000 if n == 7 else 200) for n in range(60)}
    texts |= {100 + n: " | ".join(words(rng, 80)) for n in range(30)} | {
        130: None,
        131: "",
    }
    texts |= {200 + n: apply_random_edits(rng, texts[n], n % 2) for n in range(10)}
    texts |= {
        300: f"{random_text(rng, 200)} {benchmark_text}",
        None: random_text(rng, 200),
    }
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3]) for n, text in texts.items()
    ]
    docs_df = frame(
        spark, rows + rows[:3], "doc_id bigint, text string, lang string, source string"
    )
    with_conflicting_columns(docs_df).selectExpr(
        "*", "0 AS score", "0 AS size"
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n < 100)) for n in range(130)]
    frame(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    frame(spark, [(1, benchmark_text)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def test_each_stage_returns_expected_rows_and_preserves_columns(spark, planted):
    docs_df = queries.read_table(spark, planted, "documents")
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(spark, docs_df, planted).checkpoint()
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
    clean_ids = Counter([*range(60), None])
    assert ids_by_stage["quality"] == clean_ids + Counter(
        [0, 1, 2, *range(200, 210), 300]
    )
    assert ids_by_stage["near_duplicates"] == clean_ids + Counter([300])
    assert ids_by_stage["decontamination"] == clean_ids
    assert {ids_by_stage["mixing"][n] for n in range(0, 60, 3)} == {3} and set(
        ids_by_stage["mixing"]
    ) < set(clean_ids)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs_df.columns == [
        *columns,
        "shard",
        "slot",
    ] and preserves_conflicting_columns(docs_df.collect())


def test_pipeline_handles_empty_tables(spark, planted, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, planted, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
