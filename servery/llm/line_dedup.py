"""Remove exact and near-duplicate lines across a corpus, based on edit similarity.

Lines are normalised, and each distinct line gets a SimHash fingerprint. A join on the fingerprints' pigeonhole blocks
generates candidate pairs (see `simhash`); text is fetched and edit distance verified only for those pairs.
The first line of each connected component is kept. Fingerprints and the edit distances of longer lines are computed
in NumPy on the executors.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs, literal
from servery.llm.edit_distance import within_edits
from servery.llm.frames import (
    digest,
    let,
    materialize,
    pack_columns,
    source_bytes,
    materialize_with_cleanup,
    materialize_all_with_cleanup,
    unpack_columns,
)
from servery.llm.grouping import (
    copies_per_wave,
    similar_groups,
    wave_shuffle_budget,
    with_root,
)
from servery.llm.simhash import (
    SimHash,
    are_candidates,
    block_buckets,
    cell_masks,
    renumber_buckets_by_size,
    prefix_buckets,
)
from servery.operators.joins import lookup_null_safe, union_all

_WORD_CHARS = r"\p{javaLetterOrDigit}\p{M}"
_WORD = literal(f"[{_WORD_CHARS}]")
# Matches any run of non-word characters, unless it is already a single space.
_SEPARATOR = literal(f"[^{_WORD_CHARS}](?:[^{_WORD_CHARS}]++|(?<! ))")

# Up to this many characters, Spark's built-in levenshtein costs no more than passing the pair to NumPy.
_IN_JOIN_VERIFY_LIMIT = 128

_DOCUMENT_KEY = ("doc_id", "version")
_LINE_KEY = (*_DOCUMENT_KEY, "line_no")


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, simhash: SimHash = SimHash()
) -> DataFrame:
    """Deduplicate the lines of `text`, keeping the first of each cluster, and add `n_lines` and `n_removed`.

    Lines are split on line feeds and normalised to lowercase alphanumeric words. Two lines are similar if their
    edit distance is at most (1 - `similarity`) times the longer length. Lines are ordered by `doc_id`, nulls
    first, then by position; a hash breaks ties between different texts with the same id.

    Identical lines are always linked, and dissimilar ones never are. Similar lines are linked if their fingerprints
    share enough blocks. Recall is nearly perfect for changed words or passages, but drops when typos leave few
    shingles intact, starting at about one typo per 20 characters. Use narrower shingles to catch those.

    Lines without words are always kept, and texts are never truncated. A null text stays null and has no lines;
    a text with all lines removed becomes empty. Rows with the same id and text count as one document and get
    the same result. Empty input returns no rows. Long near-duplicates are usually verified in roughly linear
    time; other candidates take time quadratic in the length of the span where they differ.
    """
    keyed = pack_columns(docs, "doc_id", "xxhash64(text) AS version", "text")
    first_occurrences = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_first_occurrences(keyed, similarity, simhash)
    )
    joined = lookup_null_safe(
        keyed.drop("text"), first_occurrences.hint("shuffle_hash"), _DOCUMENT_KEY
    )

    non_word_line_nos = f"filter(sequence(0, size(lines) - 1), line_no -> lines[line_no] NOT RLIKE {_WORD})"
    retained_lines = f"transform(sort_array(concat(coalesce(kept, array()), {non_word_line_nos})), line_no -> lines[line_no])"
    result = let(
        "lines",
        "split(row.text, '\\n')",
        f"struct(array_size(lines) AS total, {retained_lines} AS staying)",
    )
    return unpack_columns(
        joined.selectExpr("row", f"IF(row.text IS NULL, NULL, {result}) AS result"),
        text="array_join(result.staying, '\\n')",
        n_lines="coalesce(result.total, 0)",
        n_removed="coalesce(result.total - array_size(result.staying), 0)",
    )


def _find_first_occurrences(
    docs: DataFrame, similarity: float, simhash: SimHash
) -> DataFrame:
    """Return `kept`, the numbers of the lines that come first in their cluster, for each document that has any."""
    lines, *candidate_batches = materialize_all_with_cleanup(
        docs.sparkSession,
        lambda: _build_line_index_and_candidates(docs, similarity, simhash),
    )
    candidates = union_all(candidate_batches)
    corpus_bytes = lines.selectExpr("coalesce(sum(bytes), 0)").first()[0]
    # Each line is replicated once per bucket, and long lines have the most buckets.
    exploded = candidates.selectExpr("*", f"explode({prefix_buckets(simhash)})")
    per_wave = copies_per_wave(exploded, "bytes + 8 * size(buckets)", corpus_bytes)

    clustered = with_root(
        candidates, _cluster_similar_lines(candidates, simhash, per_wave)
    )
    line_key = f"struct({', '.join(_LINE_KEY)})"
    first_lines = clustered.groupBy("root").agg(F.expr(f"min({line_key}) AS first"))
    duplicates = lookup_null_safe(clustered, first_lines, ["root"], "inner").filter(
        f"{line_key} != first"
    )
    combined = union_all(
        [
            lines.select(*_LINE_KEY),
            duplicates.selectExpr(*_DOCUMENT_KEY, "line_no AS beaten"),
        ]
    )
    return combined.groupBy(*_DOCUMENT_KEY).agg(
        F.expr("array_except(collect_list(line_no), collect_list(beaten)) AS kept")
    )


def _build_line_index_and_candidates(
    docs: DataFrame, similarity: float, simhash: SimHash
) -> Iterator[DataFrame]:
    """Yield the first occurrence and `bytes` of each distinct line, then batches of full rows for candidate lines.

    No later step needs the text of the other lines, so it does not have to stay on disk.
    """
    lines = materialize(_distinct_lines(docs, similarity))
    buckets = renumber_buckets_by_size(
        block_buckets(lines.filter("edits > 0"), simhash, similarity)
    )
    yield lines.select(*_LINE_KEY, "bytes")

    masks = [f"{mask} AS {name}" for name, mask in cell_masks(simhash).items()]
    stored_bytes = source_bytes(lines)
    num_batches = max(stored_bytes // wave_shuffle_budget(lines, stored_bytes // 3), 1)
    for predicate in _id_range_predicates(lines, num_batches):
        line_buckets = (
            buckets.filter(predicate)
            .groupBy("id")
            .agg(*exprs("sort_array(collect_list(bucket)) AS buckets", *masks))
        )
        batch = (
            lines.filter(predicate)
            .join(line_buckets.hint("shuffle_hash"), "id")
            .withColumn("length", F.length("wording"))
        )
        yield batch.filter(f"size({prefix_buckets(simhash)}) > 0")


def _id_range_predicates(lines: DataFrame, num_ranges: int) -> list[str]:
    """Return predicates for roughly even id ranges. Ids increase across files, so each range reads only its own files."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        sorted(
            {
                int(quantile)
                for quantile in lines.approxQuantile("id", probabilities, 0.01)
            }
        )
        if probabilities
        else []
    )
    return [
        f"id >= {low} AND id < {high}"
        for low, high in pairwise([0, *boundaries, 2**63 - 1])
    ]


def _distinct_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """Return one row per `wording` with its `id`, allowed `edits`, first occurrence and `rank` (lower if more frequent)."""
    lines = docs.selectExpr(
        *_DOCUMENT_KEY, "posexplode(split(text, '\\n')) AS (line_no, line)"
    )
    normalized = lines.selectExpr(
        *_LINE_KEY, f"trim(regexp_replace(lower(line), {_SEPARATOR}, ' ')) AS wording"
    )
    aggregates = (
        "first(wording) AS wording",
        "-count(*) AS rank",
        f"min(struct({', '.join(_LINE_KEY)})) AS first",
    )
    distinct = (
        normalized.groupBy(F.expr(digest("wording")))
        .agg(*exprs(*aggregates))
        .filter("wording != ''")
    )
    max_edits = f"CAST(floor(length(wording) * (1 - {similarity}BD)) AS int) AS edits"
    size = "octet_length(wording) AS bytes"
    return distinct.selectExpr(
        "monotonically_increasing_id() AS id",
        "wording",
        size,
        max_edits,
        "rank",
        "first.*",
    )


def _cluster_similar_lines(
    candidates: DataFrame, simhash: SimHash, per_wave: int
) -> DataFrame:
    """Cluster similar lines. Pairs are filtered by length and masks, then by shared buckets, before comparing text.

    Short lines often collide on a common phrase, so they are verified inside the join, which emits only their matches.
    """
    masks = cell_masks(simhash)
    max_edits = "greatest(a.edits, b.edits)"
    shared_cells = " + ".join(f"bit_count(a.{mask} & b.{mask})" for mask in masks)
    prefilter = f"abs(a.length - b.length) <= {max_edits} AND {are_candidates(shared_cells, simhash)}"
    shared_buckets = "array_intersect(a.buckets, b.buckets)"
    is_short = f"greatest(a.length, b.length) <= {_IN_JOIN_VERIFY_LIMIT}"
    distance_check = (
        f"IF({is_short}, levenshtein(a.wording, b.wording, {max_edits}) >= 0, true)"
    )
    return similar_groups(
        candidates.selectExpr(
            f"explode({prefix_buckets(simhash)}) AS bucket", "id", "rank"
        ),
        candidates.select("id", "buckets", "wording", "length", "edits", *masks),
        f"IF({prefilter}, {are_candidates(f'size({shared_buckets})', simhash)} AND {distance_check}, false)",
        meet_in=f"IF({prefilter}, array_min({shared_buckets}), NULL)",
        confirmed=within_edits(
            f"IF({is_short}, '', a.wording)",
            f"IF({is_short}, '', b.wording)",
            max_edits,
        ),
        per_wave=per_wave,
    ).roots
