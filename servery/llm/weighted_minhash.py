"""Near-duplicate detection using improved consistent weighted sampling (Ioffe, 2010) over TF-IDF word shingles.

A shingle's weight is its term frequency times 1 + ln((1 + texts) / (1 + document frequency)), computed over
all distinct texts, which downweights boilerplate. The probability that two texts draw the same sample equals
their weighted Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.
Texts that collide in an LSH band become candidate pairs and are verified by their exact similarity.

A cluster of near duplicates raises the document frequency of its own shingles, while each copy's edits stay rare.
With IDF alone, two copies would therefore become less similar as the cluster grows. To avoid this, every text is
also sampled and compared using raw term frequencies, and either similarity can link a pair: IDF tolerates
differing boilerplate but cannot separate near duplicates.

Shingles unique to one text can never match. They are pooled into a single term, which preserves all
similarities, and a text is not sampled if its unique shingles alone keep it below the threshold.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs
from servery.llm.frames import (
    digest,
    materialize,
    pack_columns,
    materialize_with_cleanup,
    unpack_columns,
)
from servery.llm.grouping import (
    Clusters,
    copies_per_wave,
    crowded,
    assign_document_clusters,
    similar_groups,
    with_root,
)
from servery.llm.shared_shingles import shared_shingles
from servery.llm.sketches import intersection_upper_bound, parity_aggregates
from servery.llm.words import mix64, salted_hash

# A term is one occurrence of a shingle, encoded as a hash whose low bits hold the shingle's IDF in units of 1/1024.
_WEIGHT_MASK = 2**16 - 1
_IDF_UNIT = 1024

_TERMS_PER_BLOCK = 256


@dataclass(frozen=True)
class WeightedMinHash:
    """MinHash LSH settings. The default false negative rate is 1 in 14,000 at the threshold and negligible at 0.9."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5
    seed: int = 0

    def band_keys(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        seeds = salted_hash(
            np.arange(self.bands * self.band_samples, dtype=np.uint64), self.seed + 1
        )
        return (
            consistent_samples(terms, weights, seeds)
            .reshape(self.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )


def near_duplicate_classes(
    docs_df: DataFrame, minhash: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size` and links for each input row; see `assign_document_clusters`.

    A cluster is a connected component of identical or similar texts. Words are lowercased runs of letters and
    digits, texts are never truncated, and a text shorter than the shingle size forms a single shingle.
    A text without words matches only its exact duplicates, and null is treated as empty text. Repeated rows count
    as duplicates, a cluster's id is null only if all of its members' ids are, and empty input returns no rows.
    """
    return materialize_with_cleanup(
        docs_df.sparkSession,
        lambda: assign_document_clusters(*_cluster_texts(docs_df, minhash)),
    )


def drop_near_duplicates(
    docs_df: DataFrame, minhash: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_classes` cluster, with all its columns: one with the cluster's id.

    If several rows have that id, the tie is broken by their content.
    """
    key_expr = "concat(id, CAST(coalesce(CAST(doc_id AS string), '') AS binary)) AS key"
    keyed_df = pack_columns(docs_df, "doc_id", f"{digest('text')} AS id").selectExpr(
        "row", key_expr
    )
    row_number_expr = "row_number() OVER (PARTITION BY key ORDER BY xxhash64(CAST(row AS string))) AS copy"
    deduplicated_df = keyed_df.selectExpr("*", row_number_expr).filter("copy = 1")
    representatives_df = materialize_with_cleanup(
        docs_df.sparkSession,
        lambda: _class_representatives(*_cluster_texts(docs_df, minhash)).selectExpr(
            key_expr
        ),
    )
    return unpack_columns(deduplicated_df.join(representatives_df, "key", "left_semi"))


def consistent_samples(
    terms: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return, for each seed, a hash of the sampled term and its quantized weight level. Weights must be positive."""
    min_draws = np.full(len(seeds), np.inf)
    samples = np.zeros_like(seeds)
    seed_indices = np.arange(len(seeds))
    for start in range(0, len(terms), _TERMS_PER_BLOCK):
        block = slice(start, start + _TERMS_PER_BLOCK)
        bits = mix64(mix64(terms[block])[:, None] ^ seeds)
        scale_bits = salted_hash(bits, 1)
        step = -np.log(_uniform(bits, 0) * _uniform(bits, 1))
        scale = -np.log(_uniform(scale_bits, 0) * _uniform(scale_bits, 1))
        shift = _uniform(bits, 2)
        level = np.floor(
            np.log(weights[block], dtype=np.float32)[:, None] / step + shift
        )
        draws = np.log(scale) - step * (level - shift + 1)

        min_indices = (draws.argmin(axis=0), seed_indices)
        is_new_min = draws[min_indices] < min_draws
        min_draws[is_new_min] = draws[min_indices][is_new_min]
        samples[is_new_min] = mix64(
            bits[min_indices] + level[min_indices].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return samples


def _uniform(bits: np.ndarray, field_index: int) -> np.ndarray:
    """Extract one of three independent uniform values in the open interval (0, 1) from each 64-bit hash."""
    return (
        ((bits >> (21 * field_index)).astype(np.int32) & (2**21 - 1)).astype(np.float32)
        + 0.5
    ) * 2.0**-21


def _class_representatives(index_df: DataFrame, clusters: Clusters) -> DataFrame:
    representative = F.expr("min(struct(doc_id IS NULL, doc_id, id)) AS first")
    return (
        with_root(index_df, clusters.roots)
        .groupBy("root")
        .agg(representative)
        .select("first.*")
    )


def _cluster_texts(
    docs_df: DataFrame, minhash: WeightedMinHash
) -> tuple[DataFrame, Clusters]:
    """Return an index from each row's `doc_id` to its text digest `id`, and the clusters of those texts."""
    if not 0 < minhash.threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts_df = docs_df.selectExpr("doc_id", f"{digest('text')} AS id", "text")
    index_df = materialize(
        texts_df.selectExpr("doc_id", "id", "octet_length(text) AS bytes")
    )
    num_distinct_texts, text_bytes = index_df.selectExpr(
        "count(DISTINCT id)", "coalesce(sum(bytes), 0)"
    ).first()
    vectors_df = materialize_with_cleanup(
        docs_df.sparkSession,
        lambda: _vectors(texts_df, num_distinct_texts, text_bytes, minhash),
    )
    buckets = crowded(materialize(_lsh_buckets(vectors_df, minhash)))
    similarity_condition = _is_similar(minhash.threshold)
    per_wave = copies_per_wave(vectors_df, "8 * size(terms)", text_bytes)
    return index_df.select("doc_id", "id"), similar_groups(
        buckets, vectors_df, similarity_condition, per_wave=per_wave
    )


def _is_similar(threshold: float) -> str:
    """Return SQL testing if vectors `a` and `b` meet the threshold by TF or TF-IDF, checking cheap upper bounds first."""

    def meets_threshold(upper_bound: str, overlap: str, total_col: str) -> str:
        combined_total = f"(bigint(a.{total_col}) + b.{total_col})"
        # Loosen the bound slightly so that rounding errors cannot prune a matching pair.
        may_match = (
            f"{upper_bound} + 1 > {combined_total} * {threshold / (1 + threshold)}D"
        )
        return f"IF({may_match}, {overlap} * (1 + {threshold}BD) >= {combined_total} * {threshold}BD, false)"

    common_terms = "array_intersect(a.terms, b.terms)"
    common_weight = (
        f"aggregate({common_terms}, 0L, (sum, term) -> sum + (term & {_WEIGHT_MASK}))"
    )
    tf_condition = meets_threshold(
        intersection_upper_bound("size(a.terms)", "size(b.terms)"),
        f"size({common_terms})",
        "length",
    )
    return f"({tf_condition} OR {meets_threshold('least(a.shared, b.shared)', common_weight, 'total')})"


def _vectors(
    texts_df: DataFrame,
    num_distinct_texts: int,
    text_bytes: int,
    minhash: WeightedMinHash,
) -> DataFrame:
    """Build term vectors for the texts that share enough shingles to reach the threshold.

    Each row has `id`, `length`, the shared `terms` and their sketch, and the `shared` and `total` weights.
    """

    def idf_expr(doc_frequency: str) -> str:
        return f"CAST(round({_IDF_UNIT} * (1 + ln({1 + num_distinct_texts} / (1 + {doc_frequency})))) AS bigint)"

    distinct_df = texts_df.groupBy("id").agg(F.expr("first(text) AS text"))
    numbered_df = materialize(
        distinct_df.selectExpr("*", "monotonically_increasing_id() AS owner")
    )
    postings_df = shared_shingles(numbered_df, minhash.shingle_words, text_bytes)
    weights_df = materialize(
        postings_df.groupBy("shingle").agg(F.expr(f"{idf_expr('count(*)')} AS weight"))
    )
    # Shared shingles weigh less than unique ones, so their fraction by count is an upper bound on that by weight.
    shared_counts_df = postings_df.groupBy("owner", "length").agg(
        F.expr("sum(repeats) AS shared")
    )
    candidates_df = materialize(
        shared_counts_df.filter(f"shared >= length * {minhash.threshold}BD")
    )
    sketch_aggs = parity_aggregates(f"shiftright(term, {_WEIGHT_MASK.bit_length()})")
    return (
        postings_df.join(candidates_df.hint("shuffle_hash"), "owner", "left_semi")
        .join(weights_df, "shingle")
        .selectExpr(
            "owner",
            "length",
            "weight",
            "shingle",
            "explode(sequence(1, repeats)) AS nth",
        )
        .selectExpr(
            "owner",
            "length",
            "weight",
            f"xxhash64(shingle, nth) & ~{_WEIGHT_MASK} | weight AS term",
        )
        .groupBy("owner", "length")
        .agg(
            *exprs(
                "sort_array(collect_list(term)) AS terms",
                "sum(weight) AS shared",
                *sketch_aggs,
            )
        )
        .selectExpr("*", f"shared + (length - size(terms)) * {idf_expr('1')} AS total")
        .join(numbered_df.select("owner", "id"), "owner")
        .drop("owner")
    )


def _lsh_buckets(vectors_df: DataFrame, minhash: WeightedMinHash) -> DataFrame:
    """Return one row per text, weighting and band. The text with the most frequent shingles represents its bucket."""

    def compute_band_keys(
        terms: pa.Array, pooled_terms: pa.Array, lengths: pa.Array, totals: pa.Array
    ) -> pa.Array:
        keys = []
        for shared_terms, pooled_term, length, total in zip(
            terms, pooled_terms.to_numpy(), lengths.to_numpy(), totals.to_numpy()
        ):
            hashes = np.append(shared_terms.values.to_numpy(), pooled_term)
            bands = []
            for shared_weights, total_weight in (
                np.ones(len(shared_terms), np.int64),
                length,
            ), (hashes[:-1] & _WEIGHT_MASK, total):
                if shared_weights.sum() + 1 > total_weight * minhash.threshold:
                    weights = np.append(
                        shared_weights, total_weight - shared_weights.sum()
                    )
                    bands.append(
                        minhash.band_keys(
                            hashes[weights > 0].view(np.uint64), weights[weights > 0]
                        )
                    )
            keys.append(np.unique(bands))
        return pa.array(keys, pa.list_(pa.int64()))

    keys = F.arrow_udf(compute_band_keys, "array<bigint>")(
        *exprs("terms", "xxhash64(id)", "length", "total")
    )
    return vectors_df.select(
        "id", F.expr("total / length AS rank"), F.explode(keys).alias("bucket")
    )
