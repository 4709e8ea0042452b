"""Find benchmark passages in documents with a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008).

A passage of n word shingles matches a document window of n shingles if the window contains at least r of
them. Any n - r + 1 of the passage's shingles must then include one from the window, so only the n - r + 1
rarest in the corpus are joined. Length and positional filters narrow each hit to candidate windows, which
are then verified. Shingles are compared as text, so the result is exact.

The corpus is scanned once for benchmark shingles, and all later steps use only those hits.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs, literal
from servery.llm.frames import (
    broadcast_if_small,
    digest,
    materialize,
    pack_columns,
    materialize_with_cleanup,
    unpack_columns,
)
from servery.operators.ordering import high_water_mark

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD = literal(r"[\p{Alnum}\P{ASCII}]+")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: float = 0.8,
    passage_words: int | None = None,
    max_shift: int | None = None,
    shingle_words: int = 5,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` by matching `benchmark` (`item_id`, `text`).

    A passage is a whole item or, if `passage_words` is set, each sliding window of that many words; a shorter
    item is a single passage. A document window must contain at least the fraction `containment` of a passage's
    shingles, each within `max_shift` words of its expected position if set. `containment=1, max_shift=0`
    therefore requires an exact word-for-word match. A document with fewer shingles than required is clean.

    `spans` holds the disjoint word ranges [start, end) covered by matching windows, `n_hit` is their total
    length, and `item_ids` holds the sorted, distinct ids of the matched items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are never
    truncated. Null or empty text has no words: such a document is clean and such an item matches nothing.
    An item with a null id still matches but is omitted from `item_ids`. Identical texts get identical results
    regardless of id. An empty benchmark leaves all documents clean, and empty input returns no rows.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must be above 0 and at most 1")
    spark = docs.sparkSession
    shift_expr = "size" if max_shift is None else str(max_shift)
    matches = materialize_with_cleanup(
        spark,
        lambda: _find_contaminated_texts(
            docs,
            _build_passages(benchmark, passage_words, shingle_words),
            containment,
            shift_expr,
        ),
    )
    n_words = f"CAST(coalesce(regexp_count(text, {_WORD}), 0) AS bigint) AS n_words"
    return unpack_columns(
        pack_columns(docs, f"{digest('text')} AS doc", n_words).join(
            matches, "doc", "left"
        ),
        n_words="n_words",
        n_hit="coalesce(n_hit, 0)",
        spans="coalesce(spans, array())",
        item_ids="coalesce(item_ids, array())",
        contaminated="n_hit IS NOT NULL",
    )


def _find_contaminated_texts(
    docs: DataFrame, item_passages: DataFrame, containment: float, shift_expr: str
) -> DataFrame:
    """Return (doc, n_hit, spans, item_ids) for each distinct text that matches a passage."""
    passage_sources = materialize(item_passages)
    required_expr = f"CAST(ceil(size(shingles) * {containment}BD) AS int) AS required"
    passages = materialize(
        passage_sources.drop("item_id").distinct().selectExpr("*", required_expr)
    )
    hits = materialize(_find_shingle_hits(docs, passages))
    candidates = _find_candidate_windows(
        hits, broadcast_if_small(_select_prefix_shingles(passages, hits)), shift_expr
    )
    windows = materialize(_verify_candidates(candidates, hits, passages, shift_expr))
    return _merge_spans(windows).join(
        _collect_item_ids(windows, passage_sources), "doc"
    )


def _split_words(text: str) -> str:
    old_chars = string.ascii_uppercase + _SEPARATORS
    new_chars = string.ascii_lowercase + " " * len(_SEPARATORS)
    return f"array_remove(split(translate(coalesce({text}, ''), {literal(old_chars)}, {literal(new_chars)}), ' '), '')"


def _shingles(words: str, width: str) -> str:
    """Build a SQL expression for all `width`-word shingles as strings, or null if there are too few words."""
    ngrams = f"transform(sequence(1, size({words}) - {width} + 1), at -> concat_ws(' ', slice({words}, at, {width})))"
    return f"IF(size({words}) >= {width}, {ngrams}, NULL)"


def _build_passages(
    benchmark: DataFrame, passage_words: int | None, shingle_words: int
) -> DataFrame:
    """Return (item_id, passage, width, shingles). A passage under `shingle_words` words becomes one shorter shingle."""
    length_expr = f"least(size(words), {literal(passage_words)})"
    passages_expr = f"transform(sequence(1, size(words) - {length_expr} + 1), at -> slice(words, at, {length_expr}))"
    return (
        benchmark.selectExpr("item_id", f"{_split_words('text')} AS words")
        .filter("size(words) > 0")
        .selectExpr("item_id", f"explode({passages_expr}) AS run")
        .selectExpr(
            "*",
            f"least(size(run), {shingle_words}) AS width",
            "concat_ws(' ', run) AS wording",
        )
        .selectExpr(
            "item_id",
            f"{digest('wording')} AS passage",
            "width",
            f"{_shingles('run', 'width')} AS shingles",
        )
    )


def _find_shingle_hits(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return (doc, doc_size, position, shingle) for each occurrence of a benchmark shingle in a distinct text."""
    widths = [width for (width,) in passages.select("width").distinct().collect()]
    vocabulary = broadcast_if_small(
        passages.selectExpr("explode(shingles) AS shingle").distinct()
    )
    return (
        docs.selectExpr(f"{digest('text')} AS doc", f"{_split_words('text')} AS words")
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .withColumn("doc_size", F.expr("size(words) - width + 1"))
        .selectExpr(
            "doc",
            "doc_size",
            f"posexplode({_shingles('words', 'width')}) AS (position, shingle)",
        )
        .join(vocabulary, "shingle", "left_semi")
        .distinct()
    )


def _select_prefix_shingles(passages: DataFrame, hits: DataFrame) -> DataFrame:
    """Select just enough of each passage's rarest shingles that any match must contain at least one."""
    shingles = passages.withColumn("size", F.size("shingles")).selectExpr(
        "passage", "size", "required", "posexplode(shingles) AS (offset, shingle)"
    )
    rank_expr = "row_number() OVER (PARTITION BY passage ORDER BY `count` NULLS FIRST, shingle, offset) AS rank"
    ranked = shingles.join(
        hits.groupBy("shingle").count(), "shingle", "left"
    ).selectExpr("*", rank_expr)
    return ranked.filter("rank <= size - required + 1 AND `count` > 0").select(
        *shingles.columns
    )


def _find_candidate_windows(
    hits: DataFrame, prefixes: DataFrame, shift_expr: str
) -> DataFrame:
    """Return the windows that contain a prefix shingle and pass the length and positional filters."""
    min_start = f"greatest(0, position - size + 1, position - offset - {shift_expr})"
    max_start = f"least(greatest(doc_size - size, 0), position, position - offset + {shift_expr})"
    filtered_hits = hits.join(prefixes, "shingle").filter(
        f"doc_size >= required AND {min_start} <= {max_start}"
    )
    starts_expr = f"explode(sequence({min_start}, {max_start})) AS start"
    return filtered_hits.selectExpr(
        "doc", "doc_size", "passage", starts_expr
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, hits: DataFrame, passages: DataFrame, shift_expr: str
) -> DataFrame:
    """Return (doc, passage, start, end) for the windows that meet the containment threshold.

    Hits are grouped into overlapping bins twice as long as the longest passage, so all hits for a window are
    in a single row and the cost per window is independent of document length.
    """
    bin_stride = max(high_water_mark(passages, "size(shingles)"), 1)
    binned_hits = (
        hits.selectExpr(
            "*",
            f"explode(array(position DIV {bin_stride}, position DIV {bin_stride} - 1)) AS zone",
        )
        .groupBy("doc", "zone")
        .agg(F.expr("collect_list(struct(position, shingle)) AS nearby"))
    )
    in_range = f"hit.position BETWEEN start AND start + size - 1 AND abs(hit.position - start - offset) <= {shift_expr}"
    contained = f"filter(shingles, (shingle, offset) -> exists(nearby, hit -> hit.shingle = shingle AND {in_range}))"
    return (
        candidates.join(passages.withColumn("size", F.size("shingles")), "passage")
        .selectExpr("*", f"start DIV {bin_stride} AS zone")
        .join(binned_hits, ["doc", "zone"])
        .filter(f"size({contained}) >= required")
        .selectExpr(
            "doc",
            "passage",
            "start",
            "start + least(size, doc_size) + width - 1 AS end",
        )
    )


def _merge_spans(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows within each document."""
    window_spec_prefix = (
        "PARTITION BY doc ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        windows.select("doc", "start", "end")
        .distinct()
        .selectExpr(
            "*",
            f"IF(start <= max(end) OVER ({window_spec_prefix} 1 PRECEDING), 0, 1) AS opens",
        )
        .selectExpr("*", f"sum(opens) OVER ({window_spec_prefix} CURRENT ROW) AS span")
        .groupBy("doc", "span")
        .agg(*exprs("min(start) AS start", "max(end) AS end"))
        .groupBy("doc")
        .agg(
            *exprs(
                "sum(end - start) AS n_hit",
                "sort_array(collect_list(struct(start, end))) AS spans",
            )
        )
    )


def _collect_item_ids(windows: DataFrame, sources: DataFrame) -> DataFrame:
    items = (
        windows.select("doc", "passage")
        .distinct()
        .join(sources.select("passage", "item_id").distinct(), "passage")
    )
    return items.groupBy("doc").agg(
        F.expr("sort_array(collect_set(item_id)) AS item_ids")
    )
