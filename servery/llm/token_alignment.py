"""Align the tokens that two tokenizers, A and B, produce for the same text, for cross-vocabulary distillation.

Two tokens are linked if their byte spans overlap. Boundaries shared by both tokenizers (cuts) split the text
into groups. Links and cuts are found with a two-pointer merge of sorted end offsets. The merge is vectorized
across all texts in a chunk, so each Python iteration advances thousands of pointers.
"""

from collections.abc import Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs
from servery.llm.frames import (
    materialize,
    pack_columns,
    materialize_with_cleanup,
    unpack_columns,
)
from servery.llm.tokenizer_pair import TokenizerFiles, TokenizerPair, Tokens
from servery.llm.words import VALID_TEXT, to_list_array, find_runs
from servery.operators.joins import union_all

_POSITIONS = "array<struct<a: int, b: int>>"

# Columns that `align_tokens` can add. Each is documented on the `Alignment` property of the same name.
ALIGNMENT_COLUMNS = {
    "ids_a": "array<int>",
    "ids_b": "array<int>",
    "links": _POSITIONS,
    "cuts": _POSITIONS,
    "sizes": "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint>",
    "groups": "string",
    "tally": "struct<pairs: array<bigint>, links: array<int>>",
}

# Upper bound on the number of id pairs broadcast, regardless of corpus size.
FREQUENT_PAIRS = 2**20

# An id pair is packed into one integer: A's id in the high bits and B's in this many low bits.
_ID_BITS = 20

# Longer texts are split across several merge lanes to avoid stragglers.
_WORDS_PER_LANE = 128

_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    docs_df: DataFrame,
    files: TokenizerFiles,
    columns: Sequence[str] = ("ids_a", "ids_b", "links", "cuts"),
) -> DataFrame:
    """Encode each `text` with both tokenizers and add the requested `ALIGNMENT_COLUMNS`, without a shuffle.

    Texts get a leading space and are never truncated. No special tokens are added, and any in the input are
    treated as plain text. A text has no tokens if it is null, empty or does not round-trip byte for byte through
    both tokenizers. Rows are aligned independently, including duplicates, and empty input returns no rows.
    """

    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizers = TokenizerPair(files)
        for texts in batches:
            for alignment in starmap(Alignment, tokenizers.encode(texts)):
                yield pa.StructArray.from_arrays(
                    [getattr(alignment, name) for name in columns], columns
                )

    schema = ", ".join(f"{name} {ALIGNMENT_COLUMNS[name]}" for name in columns)
    aligned_df = pack_columns(docs_df, "text").withColumn(
        "aligned", F.arrow_udf(align_batches, schema)(F.expr(VALID_TEXT))
    )
    return unpack_columns(aligned_df, **{name: f"aligned.{name}" for name in columns})


def link_counts(aligned_df: DataFrame) -> DataFrame:
    """Aggregate the `tally` column into a translation table of total `links` per (`id_a`, `id_b`) pair.

    `is_best` marks the pairs with the most links for their `id_b`, including ties.
    """
    counts_df = materialize(
        _explode_pair_counts(aligned_df)
        .groupBy("pair")
        .agg(F.expr("sum(here) AS links"))
    )
    unpacked_df = counts_df.selectExpr(
        "*",
        f"shiftright(pair, {_ID_BITS}) AS id_a",
        f"pair & {2**_ID_BITS - 1} AS id_b",
    )
    max_links_df = unpacked_df.groupBy("id_b").agg(F.expr("max(links) AS most"))
    return unpacked_df.join(max_links_df, "id_b").selectExpr(
        "pair", "id_a", "id_b", "links", "links = most AS is_best"
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = FREQUENT_PAIRS
) -> DataFrame:
    """Replace each row's `tally` with link frequency scores based on the `link_counts` of all rows.

    `n_best` counts the links whose pair is the most frequent for its B id, and `count_sum` sums every link's count.
    Both are 0 for rows without tokens. Duplicate rows are all counted, and empty input returns no rows.

    Pairs with more than 1 / `max_broadcast_pairs` of all links are broadcast, which bounds the broadcast size.
    Only the links of the remaining pairs are shuffled, so no pair becomes a hot key.
    """
    return materialize_with_cleanup(
        aligned_df.sparkSession,
        lambda: _add_link_scores(aligned_df, max_broadcast_pairs),
    )


def merge_token_boundaries(
    ends_a: np.ndarray, ends_b: np.ndarray, lane_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (a, b) positions of all links in order, and a mask of the links that end a group.

    `lane_offsets` holds each lane's (a, b) start position, followed by the end position of the last lane.
    Each iteration links every lane's current tokens, advances past the one that ends first (or both at a
    cut) and drops finished lanes. The sum a + b increases on every iteration, so it orders the links.
    """
    a_by_slot = np.full(len(ends_a) + len(ends_b), -1)
    is_cut = np.zeros(len(a_by_slot), bool)
    state = np.vstack([lane_offsets[:, :-1], lane_offsets[0, 1:]])
    while state.size:
        a, b, end = state
        slot, end_diff = a + b, ends_a[a] - ends_b[b]
        a_by_slot[slot], is_cut[slot] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        state = state.compress(a < end, axis=1)
    slots = np.flatnonzero(a_by_slot >= 0)
    return np.stack([a_by_slot[slots], slots - a_by_slot[slots]]), is_cut[slots]


class Alignment:
    """The links and cuts for a chunk of texts, exposed as lazily built Arrow columns."""

    def __init__(self, a: Tokens, b: Tokens):
        self._a, self._b = a, b
        self._origins = np.stack([a.text_borders, b.text_borders])
        first_words = np.searchsorted(a.word_borders, a.text_borders)
        lane_word_offsets = np.union1d(
            first_words, np.arange(0, len(a.word_borders), _WORDS_PER_LANE)
        )
        self._links, is_cut = merge_token_boundaries(
            a.ends,
            b.ends,
            np.stack([a.word_borders, b.word_borders])[:, lane_word_offsets],
        )
        self._cuts = self._links.compress(is_cut, axis=1)

    @property
    def ids_a(self) -> pa.Array:
        """Token ids from tokenizer A."""
        return to_list_array(self._a.ids, self._a.text_borders)

    @property
    def ids_b(self) -> pa.Array:
        """Token ids from tokenizer B."""
        return to_list_array(self._b.ids, self._b.text_borders)

    @property
    def links(self) -> pa.Array:
        """The zero-based positions of each pair of overlapping tokens."""
        return self._per_text(self._links)

    @property
    def cuts(self) -> pa.Array:
        """The positions of the last A token and last B token in each group."""
        return self._per_text(self._cuts)

    @property
    def sizes(self) -> pa.Array:
        """Token, group and link counts per text."""
        text_offsets = [
            *self._origins,
            self._borders(self._cuts),
            self._borders(self._links),
        ]
        return pa.StructArray.from_arrays(
            list(np.diff(text_offsets)), ["n_a", "n_b", "n_groups", "n_links"]
        )

    @property
    def groups(self) -> pa.Array:
        """The groups' token ids serialized as a string, such as `a1,a2|b1;a3|b2,b3`."""
        last_a, last_b = self._cuts
        group_ends = last_a + last_b + 1
        a_side_ends = group_ends - np.diff(last_b, prepend=-1)
        text_offsets = self._origins.sum(axis=0)
        separators = np.zeros(text_offsets[-1], np.int32)
        separators[a_side_ends], separators[group_ends] = 1, 2
        is_b = np.roll(np.logical_xor.accumulate(separators > 0), 1)
        separators[text_offsets[text_offsets > 0] - 1] = 3

        ids = np.empty_like(separators)
        ids[~is_b], ids[is_b] = self._a.ids, self._b.ids
        id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
        delimited_ids = pa.concat_arrays(
            [
                pc.binary_join_element_wise(id_strings, separator, "")
                for separator in _SEPARATORS
            ]
        )
        return pc.binary_join(
            to_list_array(
                delimited_ids.take(separators * len(id_strings) + ids), text_offsets
            ),
            "",
        )

    @property
    def tally(self) -> pa.Array:
        """Each text's distinct id pairs and their link counts, which `link_counts` aggregates."""
        text_indices = np.arange(self._origins.shape[1])
        link_to_text = np.repeat(text_indices[:-1], np.diff(self._borders(self._links)))
        keys = np.sort(
            (link_to_text << _ID_BITS | self._a.ids[self._links[0]]) << _ID_BITS
            | self._b.ids[self._links[1]]
        )
        run_starts, counts = find_runs(keys)
        text_offsets = np.searchsorted(keys[run_starts], text_indices << 2 * _ID_BITS)
        fields = [
            to_list_array(keys[run_starts] & (4**_ID_BITS - 1), text_offsets),
            to_list_array(counts.astype(np.int32), text_offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["pairs", "links"])

    def _borders(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(positions[0], self._a.text_borders)

    def _per_text(self, positions: np.ndarray) -> pa.Array:
        text_offsets = self._borders(positions)
        relative_positions = positions - np.repeat(
            self._origins[:, :-1], np.diff(text_offsets), axis=1
        )
        return to_list_array(
            pa.StructArray.from_arrays(
                list(relative_positions.astype(np.int32)), ["a", "b"]
            ),
            text_offsets,
        )


def _explode_pair_counts(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    exploded_df = df.selectExpr(
        *passthrough_columns,
        "tally.links AS counts",
        "posexplode(tally.pairs) AS (nth, pair)",
    )
    return exploded_df.selectExpr(*passthrough_columns, "pair", "counts[nth] AS here")


def _add_link_scores(aligned_df: DataFrame, max_broadcast_pairs: int) -> DataFrame:
    select_exprs = (
        "struct(* EXCEPT (tally)) AS row",
        "tally",
        "monotonically_increasing_id() AS number",
    )
    indexed_df = materialize(aligned_df.selectExpr(*select_exprs))
    counts_df = materialize(link_counts(indexed_df).select("pair", "links", "is_best"))
    (total_links,) = counts_df.selectExpr("coalesce(sum(links), 0)").first()
    frequent_pairs_df = F.broadcast(
        counts_df.filter(f"links > {total_links // max_broadcast_pairs}")
    )

    score_exprs = exprs(
        "sum(IF(is_best, here, 0)) AS n_best", "sum(here * links) AS count_sum"
    )
    joined_df = _explode_pair_counts(indexed_df, "number").join(
        frequent_pairs_df, "pair", "left"
    )
    by_rare_pair = joined_df.groupBy(
        "number", F.expr("IF(links IS NULL, pair, NULL) AS pair")
    )
    partial_scores_df = materialize(
        by_rare_pair.agg(*score_exprs, F.expr("sum(here) AS here"))
    )
    rare_scores_df = (
        partial_scores_df.join(counts_df, "pair").groupBy("number").agg(*score_exprs)
    )
    combined_df = union_all(
        [
            partial_scores_df.filter("pair IS NULL").select(rare_scores_df.columns),
            rare_scores_df,
        ]
    )
    scores_df = combined_df.groupBy("number").agg(
        *exprs("sum(n_best) AS n_best", "sum(count_sum) AS count_sum")
    )
    return unpack_columns(
        indexed_df.join(scores_df, "number", "left"),
        n_best="coalesce(n_best, 0)",
        count_sum="coalesce(count_sum, 0)",
    )
