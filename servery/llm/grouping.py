"""Cluster similar items from candidate buckets into connected components, using only built-in operators.

The result matches an all-pairs comparison within each bucket, but items that are already connected are
never compared. A bucket of a million near-duplicates therefore costs a million comparisons.

Each item is replicated to every leader and tile it is compared against, which can total many times the corpus
size. Comparisons therefore run in batches (waves), and each wave's shuffle data is freed before the next.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servery.functions.sql import exprs
from servery.llm.frames import materialize, source_bytes
from servery.operators import components
from servery.operators.joins import lookup_null_safe, union_all

# A bucket's remaining pairs are compared in tiles of about this many members per side, each with its own join key.
TILE = 256

# Minimum shuffle budget per wave, in bytes. Smaller shuffles are not worth splitting.
LEAST_WAVE_SETTING = "spark.servery.leastWaveBytes"

_DEFAULT_LEAST_WAVE_BYTES = 64 * 2**20
_BYTES_PER_FILE = 4 * 2**20
_BYTES_PER_ROW = 64
_TILE_KEY = ["bucket", "tile_row", "tile_column"]


class Clusters(NamedTuple):
    """Cluster assignments and the edges that produced them.

    `roots` holds (`id`, `root`) for every item connected to a lower id; the root is the component's minimum id.
    `links` holds the verified similar pairs (`a_id`, `b_id`), which are sufficient to connect each component.
    """

    roots: DataFrame
    links: DataFrame


def crowded(buckets: DataFrame) -> DataFrame:
    """Return the rows of buckets that contain more than one row."""
    multi_row_buckets = _step(
        buckets.groupBy("bucket").count().filter("`count` > 1").select("bucket")
    )
    return _step(
        buckets.join(multi_row_buckets.hint("shuffle_hash"), "bucket", "left_semi")
    )


def wave_shuffle_budget(rows: DataFrame, requested_bytes: int) -> int:
    """Return the shuffle budget for one wave over `rows`: `requested_bytes`, or the configured minimum if larger."""
    return max(
        requested_bytes,
        int(
            rows.sparkSession.conf.get(
                LEAST_WAVE_SETTING, str(_DEFAULT_LEAST_WAVE_BYTES)
            )
        ),
        1,
    )


def copies_per_wave(items: DataFrame, item_bytes: str, corpus_bytes: int) -> int:
    """Estimate how many item copies fit in half the corpus size. `item_bytes` is a SQL expression for item size."""
    avg_row_bytes = (
        items.selectExpr(f"coalesce(avg({item_bytes}), 0)").first()[0] + _BYTES_PER_ROW
    )
    return math.ceil(wave_shuffle_budget(items, corpus_bytes // 2) / avg_row_bytes)


def similar_groups(
    buckets: DataFrame,
    items: DataFrame,
    similar: str,
    tile: int = TILE,
    meet_in: str = "bucket",
    confirmed: Column | str = "true",
    per_wave: float = math.inf,
) -> Clusters:
    """Find the connected components of items that share a bucket and are similar.

    `buckets` holds distinct (`bucket`, `id`) rows with a `rank`, which is lowest for the most representative items.
    `items` has one row per `id`, and `similar` is a symmetric predicate on two such rows, `a` and `b`. If their
    lowest shared bucket can be derived from the rows, pass that expression as `meet_in` to skip comparing them
    in the other buckets. `confirmed` is an additional, expensive predicate evaluated only on similar pairs.
    Each wave shuffles about `per_wave` item copies; this does not affect the result.

    Each bucket's most representative member (its leader) is compared with the others and then removed from the
    bucket. This repeats, with a leader from outside the bucket's largest component, while it prunes enough pairs
    to be worthwhile. Members still outside that component are then compared with all members of other components
    in a tiled join, which evaluates the predicate as a join condition and emits only the matching edges.
    """
    items = items.selectExpr("id", "struct(*) AS item")
    members = _step(_deduplicate_buckets(buckets)).selectExpr(
        "*", "id AS root", "true AS outside"
    )
    roots = None
    links = []
    num_members = members.count()
    num_pairs = math.inf
    # A Python UDF predicate holds memory for every partition until the task ends, so avoid coalescing its partitions.
    materialize_links = materialize if isinstance(confirmed, Column) else _step
    while True:
        followers = _step(_pair_with_leaders(members))
        leader_pairs = (
            followers.filter("root != leader.root")
            .select("id", "root", "leader")
            .distinct()
        )
        predicates = _wave_predicates(
            "id",
            leader_pairs.count() if num_members > per_wave else num_members,
            per_wave,
        )
        links.append(
            union_all(
                materialize_links(
                    _verify_leader_pairs(
                        leader_pairs.filter(p), items, similar, confirmed
                    )
                )
                for p in predicates
            )
        )
        roots = _merge_components(roots, links[-1])
        members = _step(_find_unresolved_members(followers, roots))
        copies_expr = (
            f"sum(ceil(outsiders / {tile}) + IF(outside, ceil(size / {tile}), 0))"
        )
        prev_num_pairs, (num_members, num_pairs, copies) = (
            num_pairs,
            members.selectExpr("count(*)", "sum(outsiders)", copies_expr).first(),
        )
        if (
            not num_members
            or num_pairs <= tile * num_members
            or num_pairs > 0.75 * prev_num_pairs
        ):
            break
    if num_members:
        match_condition = f"IF(bucket = {meet_in}, {similar}, false)"
        predicates = _wave_predicates(", ".join(_TILE_KEY), copies, per_wave)
        links.append(
            union_all(
                materialize_links(
                    _links_in_tiles(members, p, items, match_condition, confirmed, tile)
                )
                for p in predicates
            )
        )
        roots = _merge_components(roots, links[-1])
    return Clusters(roots, union_all(links).select("a_id", "b_id"))


def connected_components(links: DataFrame) -> DataFrame:
    """Run `components.connected_components`, materializing each iteration with a file count suited to its size."""
    return components.connected_components(links, _step)


def with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `id`, defaulting to the id itself if it is missing from `roots`."""
    return rows.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))


def assign_document_clusters(doc_index: DataFrame, groups: Clusters) -> DataFrame:
    """Map (`doc_id`, `id`) rows to `doc_id`, `class_id` (the cluster's minimum doc_id) and `class_size`.

    Two additional columns support auditing. `verified_links` counts the other items verified as similar to
    this row's item, and `linked_to` is the minimum doc_id among them.
    """
    docs_with_root = with_root(doc_index, groups.roots)
    cluster_stats = docs_with_root.groupBy("root").agg(
        *exprs("min(doc_id) AS class_id", "count(*) AS class_size")
    )
    min_doc_ids = doc_index.groupBy(F.expr("id AS partner")).agg(
        F.expr("min(doc_id) AS name")
    )
    neighbors = groups.links.selectExpr(
        "stack(2, a_id, b_id, b_id, a_id) AS (id, partner)"
    ).distinct()
    neighbor_docs = lookup_null_safe(neighbors, min_doc_ids, ["partner"], "inner")
    link_stats = neighbor_docs.groupBy("id").agg(
        *exprs("count(*) AS links", "min(name) AS linked_to")
    )
    return lookup_null_safe(
        lookup_null_safe(docs_with_root, cluster_stats, ["root"], "inner"),
        link_stats,
        ["id"],
    ).selectExpr(
        "doc_id",
        "class_id",
        "class_size",
        "coalesce(links, 0) AS verified_links",
        "linked_to",
    )


def _step(rows: DataFrame) -> DataFrame:
    """Coalesce and materialize with a file count based on the input size, which soon drops far below the corpus size."""
    num_files = max(
        source_bytes(rows) // _BYTES_PER_FILE,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return materialize(rows.coalesce(min(num_files, 2**31 - 1)))


def _wave_predicates(key: str, copies: int, per_wave: float) -> Iterator[str]:
    """Return one predicate per wave, hash-partitioning `key` so that each value matches exactly one."""
    num_waves = max(math.ceil(copies / per_wave), 1)
    return (
        f"pmod(xxhash64({key}), {num_waves}) = {wave}" if num_waves > 1 else "true"
        for wave in range(num_waves)
    )


def _deduplicate_buckets(buckets: DataFrame) -> DataFrame:
    """Deduplicate buckets with identical members, keeping the lowest bucket key."""
    fingerprints = buckets.groupBy("bucket").agg(
        F.expr("bit_xor(xxhash64(id)) AS members")
    )
    canonical_buckets = fingerprints.groupBy("members").agg(
        F.expr("min(bucket) AS bucket")
    )
    return buckets.join(canonical_buckets, "bucket", "left_semi").select(
        "bucket", "id", "rank"
    )


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    leaders = (
        members.filter("outside")
        .groupBy("bucket")
        .agg(F.expr("min(struct(rank, id, root)) AS leader"))
    )
    leader_pairs = lookup_null_safe(members, leaders, ["bucket"], "inner")
    return leader_pairs.filter("id != leader.id").select(
        "bucket", "id", "rank", "root", "leader"
    )


def _verify_leader_pairs(
    pairs: DataFrame, items: DataFrame, similar: str, confirmed: Column | str
) -> DataFrame:
    return (
        pairs.join(items.withColumnRenamed("item", "a"), "id")
        .join(items.toDF("leader_id", "b"), F.expr("leader.id = leader_id"))
        .filter(similar)
        .filter(confirmed)
        .selectExpr("a.id AS a_id", "b.id AS b_id", "root AS a", "leader.root AS b")
    )


def _merge_components(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """Return the updated component assignments after adding edges between their roots."""
    root_updates = connected_components(links)
    if roots is None:
        return root_updates
    remapped = roots.join(root_updates.toDF("root", "new_root"), "root", "left")
    return _step(
        remapped.selectExpr("id", "coalesce(new_root, root) AS root").unionByName(
            root_updates
        )
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of buckets spanning multiple components, with each bucket's `size` and `outsiders` count."""
    members_with_root = with_root(members.select("bucket", "id", "rank"), roots)
    component_sizes = members_with_root.groupBy("bucket", "root").agg(
        F.expr("count(*) AS size")
    )
    bucket_stats = component_sizes.groupBy("bucket").agg(
        *exprs("sum(size) AS size", "max(struct(size, root)) AS largest")
    )
    unresolved = lookup_null_safe(
        members_with_root,
        bucket_stats.filter("size > largest.size"),
        ["bucket"],
        "inner",
    )
    return unresolved.selectExpr(
        *members_with_root.columns,
        "root != largest.root AS outside",
        "size",
        "size - largest.size AS outsiders",
    )


def _links_in_tiles(
    members: DataFrame,
    in_wave: str,
    items: DataFrame,
    similar: str,
    confirmed: Column | str,
    tile: int,
) -> DataFrame:
    def attach_items(assignments: DataFrame, alias: str) -> DataFrame:
        # Tile sizes are already bounded, but Spark would treat a full tile as skewed, split both join sides, and plan,
        # fetch and sort every pair of splits. An explicit repartition prevents that skew-join optimization.
        return (
            assignments.filter(in_wave)
            .join(items.toDF("id", alias), "id")
            .drop("id")
            .repartition(*_TILE_KEY)
        )

    num_tile_rows = f"ceil(outsiders / {tile})"
    num_tile_columns = f"ceil(size / {tile})"
    outsider_tiles = members.filter("outside").selectExpr(
        "bucket",
        f"pmod(xxhash64(id), {num_tile_rows}) AS tile_row",
        f"explode(sequence(0, {num_tile_columns} - 1)) AS tile_column",
        "root AS a_root",
        "id",
    )
    member_tiles = members.selectExpr(
        "bucket",
        f"explode(sequence(0, {num_tile_rows} - 1)) AS tile_row",
        f"pmod(xxhash64(id), {num_tile_columns}) AS tile_column",
        "root AS b_root",
        "id",
        "outside",
    )
    candidate_pairs = attach_items(outsider_tiles, "a").join(
        attach_items(member_tiles, "b").hint("merge"), _TILE_KEY
    )
    verified_pairs = candidate_pairs.filter(
        f"IF(outside AND a_root >= b_root, false, {similar})"
    ).filter(confirmed)
    return verified_pairs.selectExpr(
        "a.id AS a_id", "b.id AS b_id", "a_root AS a", "b_root AS b"
    )
