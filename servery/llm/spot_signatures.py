"""Fingerprint documents by their spot signatures (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

A signature is a stopword (the anchor) plus a chain of the content words that follow it. Anchors are
frequent in prose and rare in menus, tables and banners, so a page's signature set represents its main
content rather than its boilerplate.

Two sets can only reach a Jaccard similarity t if the smaller is at least t times the size of the larger.
Sets are therefore partitioned by length so that candidate pairs fall in the same or adjacent partitions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs, literal, literals
from servery.llm.frames import (
    broadcast_if_small,
    digest,
    let,
    materialize,
    pack_columns,
    source_bytes,
    materialize_with_cleanup,
    unpack_columns,
)
from servery.llm.grouping import (
    copies_per_wave,
    crowded,
    assign_document_clusters,
    similar_groups,
)
from servery.llm.sketches import (
    PARITY_COLUMNS,
    intersection_upper_bound,
    parity_aggregates,
)

# English, German, French and Spanish stopwords: articles, auxiliaries and other very common words.
COMMON_WORDS = (
    *"a an and are as at be been by for from had has have in is it of on that the this to was were with".split(),
    *"als auf das dem den der des die ein eine für hat im ist mit nicht sich sind und von war zu".split(),
    *"au ce dans de du en est et il la le les pas pour que qui sont sur un une".split(),
    *"al con del el es las los no para por se son su una y".split(),
)

_WORD = literal(r"[\p{javaLetterOrDigit}\p{M}]+")


@dataclass(frozen=True)
class SpotSigsSettings:
    """Settings for spot signature extraction.

    A chain takes every `distance`-th content word after an anchor, up to `chain` words or the end of the text.
    If more than `max_gap` consecutive words have no anchor, as in an unsupported language, each is treated as one.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    distance: int = 1
    chain: int = 2
    max_gap: int = 24


def signatures(text: str, settings: SpotSigsSettings = SpotSigsSettings()) -> str:
    """Return a SQL expression for the full text's distinct signatures, as a sorted array of 64-bit hashes.

    Words are lowercased runs of letters and digits. If a text has no anchors, every word is treated as one,
    so the set is empty only for null or a text without words.
    """
    anchors = literals(settings.anchors)
    chain_offsets = [
        step * settings.distance - 1 for step in range(1, settings.chain + 1)
    ]

    def hash_chain(anchor: str, content_index: str) -> str:
        return f"xxhash64({anchor}, {', '.join(f'get(content, {content_index} + {offset})' for offset in chain_offsets)})"

    # The nth anchor is preceded by nth anchors, so `at - nth` is the index of the next content word.
    anchored = f"transform(spots, (at, nth) -> {hash_chain('words[at]', 'at - nth')})"
    gap = "(get(borders, nth + 1) - at - 1)"
    max_gap = f"IF(size(spots) > 0, {settings.max_gap}, 0)"
    gap_indices = f"transform(borders, (at, nth) -> IF({gap} > {max_gap}, sequence(at + 1 - nth, at + {gap} - nth), array()))"
    unanchored = f"transform(flatten({gap_indices}), at -> {hash_chain('content[at]', 'at + 1')})"
    expr = f"sort_array(array_distinct(concat({anchored}, {unanchored})))"
    expr = let("borders", "concat(array(-1), spots, array(size(words)))", expr)
    expr = let("content", "filter(words, (word, at) -> marks[at] < 0)", expr)
    expr = let("spots", "array_remove(marks, -1)", expr)
    expr = let(
        "marks",
        f"transform(words, (word, at) -> IF(word IN ({anchors}), at, -1))",
        expr,
    )
    return let(
        "words", f"regexp_extract_all(lower(coalesce({text}, '')), {_WORD}, 0)", expr
    )


def fingerprint(signature_set: str) -> str:
    """Return a SQL expression for the MD5 hash of a signature set, as 32 hex digits."""
    return f"md5(CAST({signature_set} AS string))"


def length_partition(length: str, threshold: float) -> str:
    """Return a SQL expression for a set's length partition.

    Bounds grow by a factor slightly above 1 / threshold, so rounding cannot put similar sets two partitions apart.
    """
    return (
        f"CAST(floor(ln(greatest({length}, 1)) / {1e-6 - math.log(threshold)}D) AS int)"
        if threshold
        else "0"
    )


def pruned_jaccard(a: str, b: str, threshold: float) -> str:
    """Return a SQL expression for the Jaccard similarity of two sets, with length filtering.

    If their lengths rule out `threshold`, the result is 0 and the intersection is skipped. Two empty sets have
    similarity 1. With a threshold of 0, all lengths share one partition and every result is exact.
    """
    partition_distance = f"abs({length_partition(f'size({a})', threshold)} - {length_partition(f'size({b})', threshold)})"
    is_candidate = f"{partition_distance} <= 1 AND least(size({a}), size({b})) >= {threshold}BD * greatest(size({a}), size({b}))"
    jaccard = let(
        "shared",
        f"size(array_intersect({a}, {b}))",
        f"shared / (size({a}) + size({b}) - shared)",
    )
    return f"CASE WHEN size({a}) + size({b}) = 0 THEN 1D WHEN {is_candidate} THEN {jaccard} ELSE 0D END"


def fingerprint_documents(
    docs_df: DataFrame, settings: SpotSigsSettings = SpotSigsSettings()
) -> DataFrame:
    """Add `signatures` and `fingerprint` columns. Null text is treated as empty, and empty input returns no rows."""
    signatures_df = pack_columns(docs_df, "text").selectExpr(
        "row", f"{signatures('text', settings)} AS signatures"
    )
    return unpack_columns(
        signatures_df, signatures="signatures", fingerprint=fingerprint("signatures")
    )


def compare_texts(
    rows: DataFrame,
    other_columns: Sequence[str],
    threshold: float = 0,
    settings: SpotSigsSettings = SpotSigsSettings(),
) -> DataFrame:
    """Compare each row's `text` with the texts in `other_columns`.

    Adds `fingerprint` and `n_signatures` for the text, plus `<name>_fingerprint` and the `pruned_jaccard`
    similarity `near_<name>` for each other column. Null text is treated as empty, and texts are never truncated.
    Rows are processed independently, including duplicates, and empty input returns no rows.
    """
    signature_exprs = (
        f"{signatures(f'row.{name}', settings)} AS of_{name}"
        for name in ("text", *other_columns)
    )
    output_exprs = {
        "fingerprint": fingerprint("of_text"),
        "n_signatures": "size(of_text)",
    }
    for name in other_columns:
        output_exprs[f"{name}_fingerprint"] = fingerprint(f"of_{name}")
        output_exprs[f"near_{name}"] = pruned_jaccard(
            "of_text", f"of_{name}", threshold
        )
    return unpack_columns(
        pack_columns(rows).selectExpr("row", *signature_exprs), **output_exprs
    )


def similar_documents(
    docs_df: DataFrame,
    threshold: float = 0.8,
    settings: SpotSigsSettings = SpotSigsSettings(),
) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their signatures.

    Returns `doc_id`, `class_id`, `class_size` and links for each input row; see `assign_document_clusters`.
    Clusters are the connected components of all pairs that reach `threshold`, with no false negatives. Such
    a pair must share one of each set's rarest signatures, so only those are indexed, by length partition.

    Null texts and texts without words form one cluster. Repeated rows count as duplicates of each other. A
    cluster's id is null only if all its members' ids are null. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return materialize_with_cleanup(
        docs_df.sparkSession, lambda: _cluster_documents(docs_df, threshold, settings)
    )


def _cluster_documents(
    docs_df: DataFrame, threshold: float, settings: SpotSigsSettings
) -> DataFrame:
    signatures_df = fingerprint_documents(docs_df.select("doc_id", "text"), settings)
    signatures_df = materialize(
        signatures_df.selectExpr(
            "doc_id", f"{digest('CAST(signatures AS string)')} AS id", "signatures"
        )
    )
    candidates_df = materialize_with_cleanup(
        docs_df.sparkSession, lambda: _build_pruned_index(signatures_df, threshold)
    )
    buckets_df = crowded(
        materialize(
            candidates_df.selectExpr("id", "rank", "explode(buckets) AS bucket")
        )
    )

    # Similar sets share many buckets. Prune most pairs by size and sketch, and intersect the rest in one bucket only.
    is_candidate = _may_reach_threshold(threshold)
    intersection_size = "size(array_intersect(a.spots, b.spots))"
    jaccard = let("shared", intersection_size, "shared / (a.size + b.size - shared)")
    groups = similar_groups(
        buckets_df,
        candidates_df,
        f"IF({is_candidate}, {jaccard} >= {threshold}D, false)",
        meet_in=f"IF({is_candidate}, array_min(array_intersect(a.buckets, b.buckets)), NULL)",
        per_wave=copies_per_wave(
            candidates_df,
            "8 * (size(spots) + size(buckets))",
            2 * source_bytes(signatures_df),
        ),
    )
    return assign_document_clusters(signatures_df.select("doc_id", "id"), groups)


def _may_reach_threshold(threshold: float) -> str:
    """Return a SQL predicate for whether the sizes and sketches of `a` and `b` allow `threshold`, with a rounding margin."""
    min_overlap = f"(a.size + b.size) * {threshold / (1 + threshold)}D - 0.01D"
    sizes = ("size(a.spots)", "size(b.spots)")
    return f"(least({', '.join(sizes)}) >= {min_overlap} AND {intersection_upper_bound(*sizes)} >= {min_overlap})"


def _build_pruned_index(signatures_df: DataFrame, threshold: float) -> DataFrame:
    """Build a prefix-filter index of the distinct sets with enough shared signatures to reach `threshold`.

    Each set gets `buckets` for its rarest signatures, in its own length partition and the next. Signatures unique
    to one set are the rarest: they count toward the prefix and `size`, but are neither indexed nor kept in `spots`.
    """
    deduplicated_df = signatures_df.select("id", "signatures").dropDuplicates(["id"])
    sets_df = materialize(
        deduplicated_df.selectExpr(
            "*", "size(signatures) AS size", "monotonically_increasing_id() AS owner"
        )
    )
    postings_df = sets_df.selectExpr("owner", "explode(signatures) AS spot")
    shared_signatures_df = materialize(
        postings_df.groupBy("spot")
        .agg(F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    shared_postings_df = materialize(
        postings_df.join(shared_signatures_df.hint("shuffle_hash"), "spot")
    )

    min_overlap = f"CAST(ceil(size * {threshold}BD) AS int)"
    shared_counts_df = (
        shared_postings_df.groupBy("owner")
        .agg(F.expr("count(*) AS held"))
        .join(sets_df.select("owner", "id", "size"), "owner")
    )
    candidate_postings_df = shared_postings_df.join(
        broadcast_if_small(shared_counts_df.filter(f"held >= {min_overlap}")), "owner"
    )
    agg_exprs = (
        "sort_array(collect_list(struct(holders, spot))).spot AS spots",
        "sum(holders) AS company",
    )
    candidates_df = candidate_postings_df.groupBy("owner", "id", "size").agg(
        *exprs(*agg_exprs, *parity_aggregates("spot"))
    )
    prefix = f"slice(spots, 1, size(spots) - {min_overlap} + 1)"
    buckets = f"flatten(transform({prefix}, spot -> array(xxhash64(spot, own), xxhash64(spot, own + 1)))) AS buckets"
    with_partition_df = candidates_df.selectExpr(
        "*", f"{length_partition('size', threshold)} AS own"
    )
    return with_partition_df.selectExpr(
        "id", "size", "spots", *PARITY_COLUMNS, "-company / size AS rank", buckets
    )
