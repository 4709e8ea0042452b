"""Turn a raw corpus into training shards: filter, deduplicate, decontaminate, mix and shard.

`sf_dir` holds the Parquet datasets `documents`, `labels` and `benchmark`. Each stage consumes the previous
stage's output and preserves its schema; the last adds `shard` and `slot`. Extra columns are passed
through regardless of their names, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from servery import build_session
from servery.llm.frames import (
    materialize,
    pack_columns,
    materialize_with_cleanup,
    unpack_columns,
)
from servery.llm.mixing import sample_mixture, round_to_whole_documents, word_count
from servery.llm.queries import (
    QUALITY_THRESHOLD,
    SHARDS,
    read_table,
    plan_standard_mixture,
    find_verbatim_contamination,
    with_quality,
)
from servery.llm.sharding import assign_shards_with_duplicates, write_shards
from servery.llm.weighted_minhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and blank texts. Tied votes pass.

    Texts are scored without truncation, and duplicate rows are kept or dropped together.
    """
    scored = with_quality(
        pack_columns(docs, "doc_id", "text"), read_table(spark, sf_dir, "labels")
    )
    return unpack_columns(scored.filter(f"score >= {QUALITY_THRESHOLD}D"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates (including identical rows): lowest id, nulls last.

    Texts are compared without truncation, and null and empty texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim benchmark passage. Null and empty texts are kept.

    Texts are searched without truncation, and duplicate rows are kept or dropped together.
    """
    flagged = find_verbatim_contamination(
        pack_columns(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_columns(flagged.filter("NOT contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source mixture. Each appears zero to three times with the same id.

    A null source is its own group, duplicate rows count separately, and documents without words are excluded.
    Documents are never truncated, so a source may miss its target by half the length of a long document.
    """
    sized_docs = materialize(
        pack_columns(docs, "doc_id", "source", f"{word_count('text')} AS size")
    )
    return unpack_columns(
        round_to_whole_documents(
            sample_mixture(sized_docs, plan_standard_mixture(sized_docs))
        )
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row a slot in one of 40 balanced shards, regardless of its text and even if its id is null.

    Copies of a document are placed independently to avoid reading them consecutively.
    """
    return assign_shards_with_duplicates(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.corpus), args.output)


if __name__ == "__main__":
    main()
