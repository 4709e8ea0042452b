"""Score documents for toxicity with a convolutional classifier, and flag them using per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs
from servery.llm.frames import broadcast_if_small, pack_columns, unpack_columns
from servery.llm.text_cnn import CnnSettings, TextCnn
from servery.llm.training import SampleLimit, labelled_sample
from servery.llm.words import map_texts
from servery.operators.joins import lookup_null_safe

_SCORE_BINS = 1000


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train on the documents with a `label` in `labels_df` (1 for toxic), or a balanced sample within `sample_limit`.

    With no training examples, the model gives every text the same low score.
    """
    texts, labels = labelled_sample(docs_df, labels_df, sample_limit, balanced=True)
    return TextCnn(texts, np.array(labels, bool).astype(np.float64), settings)


def score_toxicity(docs_df: DataFrame, model: TextCnn) -> DataFrame:
    """Add a `score` between 0 and 1, without a shuffle. The score depends only on the text.

    Pooling covers the full text, so an insult counts regardless of its position or the document's length.
    Null text is treated as empty, duplicate rows get the same score, and empty input returns no rows.
    """
    return docs_df.withColumn(
        "score", map_texts(lambda texts: pa.array(model.probabilities(texts)), "double")
    )


def calibrate_thresholds(
    scored_df: DataFrame, labels_df: DataFrame, min_examples: int = 5
) -> DataFrame:
    """Return the `threshold` for each `lang` that maximizes F1 over all its labelled documents.

    The threshold is the midpoint between the scores on either side, and ties go to the highest threshold.
    Each language, including null, needs at least `min_examples` of each label. Only histograms are shuffled
    by language.
    """
    doc_labels_df = (
        labels_df.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(CAST(label AS boolean)) AS toxic"))
    )
    examples_df = scored_df.selectExpr(
        "doc_id", "lang", f"floor(score * {_SCORE_BINS}) AS bin"
    ).join(doc_labels_df, "doc_id")
    histogram_df = examples_df.groupBy("lang", "bin").agg(
        *exprs("count_if(toxic) AS toxic", "count(*) AS docs")
    )
    descending_window = "OVER (PARTITION BY lang ORDER BY bin DESC)"
    candidates_df = histogram_df.selectExpr(
        "*",
        f"2 * sum(toxic) {descending_window} / (sum(docs) {descending_window} + sum(toxic) OVER (PARTITION BY lang)) AS f1",
        f"(bin + lead(bin, 1, -1) {descending_window} + 1) / {2 * _SCORE_BINS} AS threshold",
    )
    agg_exprs = exprs(
        "max(struct(f1, threshold)).threshold AS threshold",
        "least(sum(toxic), sum(docs - toxic)) AS fewer",
    )
    return (
        candidates_df.groupBy("lang")
        .agg(*agg_exprs)
        .filter(f"fewer >= {min_examples}")
        .select("lang", "threshold")
    )


def flag_toxic(
    scored_df: DataFrame, thresholds_df: DataFrame, default_threshold: float = 0.5
) -> DataFrame:
    """Add the `threshold` for each row's `lang` (or `default_threshold`) and set `flagged` if the score reaches it."""
    joined_df = lookup_null_safe(
        pack_columns(scored_df, "lang", "score"),
        broadcast_if_small(thresholds_df),
        ["lang"],
    )
    threshold = f"coalesce(threshold, {default_threshold}D)"
    return unpack_columns(
        joined_df, threshold=threshold, flagged=f"score >= {threshold}"
    )
