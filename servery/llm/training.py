"""Sample labelled examples for classifier training, and split documents into folds for evaluation."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.llm.frames import materialize
from servery.llm.words import VALID_TEXT
from servery.operators.joins import lookup_null_safe
from servery.sources.scratch import scratch_scope


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for the training sample collected to the driver. Scoring still covers every document."""

    rows: int = 8192
    text_bytes: int = 32 * 2**20


def in_fold(num_folds: int, fold: int) -> str:
    """Return a SQL predicate for whether a row's `doc_id` belongs to `fold`. Null ids belong to no fold."""
    return f"coalesce(crc32(CAST(CAST(doc_id AS string) AS binary)) % {num_folds} = {fold}, false)"


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, sample_limit: SampleLimit, balanced: bool
) -> tuple[pa.Array, list]:
    """Collect full texts and their labels from (`doc_id`, `label`), sampling deterministically if over `sample_limit`.

    Balanced sampling gives each label about the same share, so rare labels are kept in full. Rows with a null
    id or label are dropped. If an id has several labels or texts, the maximum is used. Examples are
    deduplicated, and their order depends only on their content.
    """
    doc_labels_df = labels_df.filter("label IS NOT NULL").join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels_df = doc_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = "CAST(shiftrightunsigned(xxhash64(doc_id), 11) AS double)"
    if balanced:
        doc_labels_df = lookup_null_safe(
            doc_labels_df, doc_labels_df.groupBy("label").count(), ["label"]
        )
        sample_key = f"{sample_key} * `count`"
    sampled_df = (
        doc_labels_df.selectExpr("doc_id", "label", f"{sample_key} AS draw")
        .orderBy("draw", "doc_id")
        .limit(sample_limit.rows)
    )
    grouped_texts = (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_df), "doc_id")
        .groupBy("doc_id", "label", "draw")
    )
    with scratch_scope(docs_df.sparkSession):
        examples_df = _limit_by_bytes(
            sample_limit.text_bytes,
            materialize(grouped_texts.agg(F.expr(f"max({VALID_TEXT}) AS text"))),
        )
        sample = (
            examples_df.selectExpr("xxhash64(text) AS hash", "label", "text")
            .distinct()
            .toArrow()
        )
    sample = sample.sort_by([("hash", "ascending"), ("label", "ascending")])
    return sample["text"].combine_chunks(), sample["label"].to_pylist()


def _limit_by_bytes(byte_budget: int, examples_df: DataFrame) -> DataFrame:
    """Greedily select examples in sampling order, skipping any whose text exceeds the remaining `byte_budget`."""
    excluded_ids = []
    for _, doc_id, size in sorted(
        examples_df.selectExpr("draw", "doc_id", "octet_length(text)").collect()
    ):
        if size <= byte_budget:
            byte_budget -= size
        else:
            excluded_ids.append(doc_id)
    return examples_df.filter(~F.col("doc_id").isin(excluded_ids))
