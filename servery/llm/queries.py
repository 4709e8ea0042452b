"""Ready-to-run jobs that apply the corpus operators with production settings.

Each job takes `(spark, location)` and processes every document. `location` is a directory with the Parquet
datasets `documents` (doc_id, text, lang, source), `labels` (doc_id, quality, toxic) and `benchmark` (item_id, text).
"""

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from servery.llm.decontamination import find_contamination
from servery.llm.frames import literal_table, materialize
from servery.llm.language_id import fit_language_id, identify_languages
from servery.llm.line_dedup import drop_repeated_lines
from servery.llm.mixing import (
    Mixture,
    sample_mixture,
    plan_mixture,
    source_sizes,
    word_count,
)
from servery.llm.periodic_runs import find_periodic_runs, most_repeated_run
from servery.llm.quality import fit_quality, score_quality
from servery.llm.repeated_substrings import remove_repeated_substrings
from servery.llm.sharding import assign_shards
from servery.llm.spot_signatures import similar_documents
from servery.llm.token_alignment import align_tokens, score_links
from servery.llm.tokenizer_pair import TokenizerFiles
from servery.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    flag_toxic,
    score_toxicity,
)
from servery.llm.training import in_fold
from servery.llm.weighted_minhash import near_duplicate_classes
from servery.operators.joins import lookup_null_safe

# Each classifier holds one fold of the documents out of training so that its accuracy can be evaluated.
TOXICITY_HELD_OUT = in_fold(4, 2)
QUALITY_HELD_OUT = LANGUAGE_HELD_OUT = in_fold(3, 1)

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
SHARDS = 40
CONTAMINATION_NGRAM_SIZE = 10
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# File names for tokenizers A and B.
TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# DuckDB SQL equivalent of `benchmark_contamination` (without spans), written as a plain join over all windows.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), passages AS (
    SELECT item_id, least(len(words), 10) AS n,
           unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS wording
    FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i : i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS wording
    FROM texts JOIN (SELECT DISTINCT n FROM passages) ON n <= len(words) WHERE NOT is_item
), hits AS (
    SELECT doc_id, CAST(item_id AS varchar) AS item, unnest(range(start, start + n)) AS word
    FROM windows JOIN passages USING (wording)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def training_labels(
    df: DataFrame, label_column: str, held_out_condition: str
) -> DataFrame:
    return df.filter(f"NOT {held_out_condition}").selectExpr(
        "doc_id", f"{label_column} AS label"
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality `score` to each document, training on the labelled documents outside the held-out fold."""
    return score_quality(
        docs, fit_quality(docs, training_labels(labels, "quality", QUALITY_HELD_OUT))
    )


def find_verbatim_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Flag spans that match ten consecutive words of a benchmark item, or the whole item if it is shorter."""
    return find_contamination(
        docs,
        benchmark,
        containment=1,
        passage_words=CONTAMINATION_NGRAM_SIZE,
        max_shift=0,
    )


def plan_standard_mixture(docs: DataFrame) -> Mixture:
    """Plan a corpus-sized mixture weighted by `SOURCE_WEIGHTS`, using each text at most three times."""
    sizes = source_sizes(docs)
    return plan_mixture(
        sizes, dict(zip(sizes, cycle(SOURCE_WEIGHTS))), max_epochs=3, shards=SHARDS
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity. `predicted` uses a global threshold and `flagged` a per-language one."""
    docs = read_table(spark, location, "documents")
    labels = training_labels(
        read_table(spark, location, "labels"), "toxic", TOXICITY_HELD_OUT
    )
    scored = materialize(
        score_toxicity(docs, fit_toxicity(docs, labels)).select(
            "doc_id", "lang", "score"
        )
    )
    return flag_toxic(
        scored, calibrate_thresholds(scored, labels), TOXICITY_THRESHOLD
    ).selectExpr(
        "doc_id",
        f"{TOXICITY_HELD_OUT} AS held_out",
        "score",
        f"CAST(score >= {TOXICITY_THRESHOLD}D AS int) AS predicted",
        "threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's quality by a vote of its labelled neighbours."""
    scored = with_quality(
        read_table(spark, location, "documents"), read_table(spark, location, "labels")
    )
    predicted_expr = f"CAST(score >= {QUALITY_THRESHOLD}D AS int) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{QUALITY_HELD_OUT} AS held_out", "score", predicted_expr
    )


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's main language, that language's share of the words, and the language spans as JSON."""
    docs = read_table(spark, location, "documents")
    model = fit_language_id(docs, training_labels(docs, "lang", LANGUAGE_HELD_OUT))
    return identify_languages(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id",
        f"{LANGUAGE_HELD_OUT} AS held_out",
        "lang_pred",
        "score",
        "to_json(spans) AS spans",
    )


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using five-word shingles and a weighted similarity of at least 0.8."""
    return near_duplicate_classes(read_table(spark, location, "documents"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Report each document's overlap with the benchmark: matched word count, spans and matched items."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return find_verbatim_contamination(
        docs, read_table(spark, location, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "to_json(spans) AS spans",
    )


def spot_signature_classes(spark: SparkSession, location: str) -> DataFrame:
    """Cluster documents whose spot signatures have a Jaccard similarity of at least 0.8."""
    return similar_documents(read_table(spark, location, "documents"))


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words the standard mixture samples from each document, with its source's size and target.

    Returns one row per input row, including rows with a null id. Duplicate rows split their sampled words evenly.
    """
    docs = read_table(spark, location, "documents")
    doc_sizes = materialize(
        docs.selectExpr("doc_id", "source", f"{word_count('text')} AS size")
    )
    mixture = plan_standard_mixture(doc_sizes)
    samples = sample_mixture(doc_sizes, mixture).selectExpr(
        *doc_sizes.columns, "end_token - first_token AS taken", "0 AS rows"
    )
    totals = samples.unionByName(
        doc_sizes.selectExpr("*", "0L AS taken", "1 AS rows")
    ).groupBy(*doc_sizes.columns)
    totals = totals.agg(F.sum("taken").alias("taken"), F.sum("rows").alias("rows"))
    exploded = totals.selectExpr("*", "explode(sequence(0, rows - 1)) AS copy")

    target_rows = [
        {"source": share.source, "source_size": share.size, "target": share.target}
        for share in mixture.shares
    ]
    targets = literal_table(
        spark, target_rows, "source string, source_size bigint, target double"
    )
    return lookup_null_safe(exploded, F.broadcast(targets), ["source"]).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "(taken + copy) DIV rows AS taken",
        "source",
    )


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Remove lines from each document that are exact or near duplicates of an earlier line in the corpus."""
    return drop_repeated_lines(
        read_table(spark, location, "documents").select("doc_id", "text")
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Build a manifest of document size, checksum, shard and slot for 40 shards that differ by at most one row."""
    content_expr = "CAST(coalesce(text, '') AS binary)"
    entries = read_table(spark, location, "documents").selectExpr(
        "doc_id",
        f"length({content_expr}) + 16L AS size",
        f"crc32({content_expr}) AS text_crc32",
        "'rows' AS law",
    )
    return assign_shards(materialize(entries), SHARDS).selectExpr(
        "*", "CAST(NULL AS int) AS grown_shard"
    )


def repeated_substrings(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's bytes covered by a previously seen 100-byte substring, and hash the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, location, "documents").select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (bytes, span) -> bytes + span.end - span.start) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_alignments(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across the two `TOKENIZERS` and score the links by corpus frequency.

    `tokenizer_dir` contains the tokenizer files and defaults to the TOKENIZER_DIR environment variable.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = TokenizerFiles.read(*(f"{folder}/{name}" for name in TOKENIZERS))
    aligned = align_tokens(
        read_table(spark, location, "documents"), files, ("sizes", "groups", "tally")
    )
    digest_expr = "IF(groups = '', '', sha2(groups, 256)) AS groups_sha256"
    scored = score_links(aligned.selectExpr("doc_id", "sizes", digest_expr, "tally"))
    return scored.select("doc_id", "sizes.*", "n_best", "count_sum", "groups_sha256")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, most repeated run, and digests of its runs and collapsed text."""
    runs_csv_expr = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    with_runs = find_periodic_runs(docs.select("doc_id", "text")).selectExpr(
        "*", f"{most_repeated_run('runs')} AS strongest"
    )
    return with_runs.selectExpr(
        "doc_id",
        "CAST(size(runs) AS bigint) AS n_runs",
        "strongest.*",
        "1000 * strongest.length DIV strongest.period AS exponent_milli",
        f"sha2({runs_csv_expr}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
