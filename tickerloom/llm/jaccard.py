"""Near-duplicate clustering using an exact Jaccard self-join on word shingles, with prefix trees.

1. Deduplicate identical shingle sets, so exact duplicates are never compared.
2. Sort each set by the global order from ``shingles``. Prune sets with too little overlap with all others combined.
3. Assign each set to one *cell*, a size-bounded partition of sets that share rare shingles.
4. Apply prefix filtering: similar sets must share a shingle in their *prefixes*, the rarest quarter at a 75% threshold.
   Only cells with overlapping prefixes are paired into a *tile*, and each tile is joined by traversing a ``trie``.
5. Emit link counts per set and a spanning forest per tile, never the pairs. Merge the forests into connected components.

Each pair of sets appears in at most one tile, so link counts are exact. A cluster of ``m`` distinct near-duplicates has
about ``m * m`` links; the work is distributed over many tiles, but still grows with the number of links. If link counts
are not needed, such a cluster is first connected using one tile per cell, so its cells need no pairwise comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.sql import with_columns, to_aliased_columns
from tickerloom.llm.components import connected_components
from tickerloom.llm.shingles import (
    FIRST_HOT_KEY,
    compute_set_statistics,
    find_shared_bundles,
)
from tickerloom.llm.spread import (
    materialize_for_join,
    get_shuffle_partitions,
    with_group_leader,
)
from tickerloom.llm.tables import materialize_table, select_sanitized_text
from tickerloom.llm.trie import WeightedSet, find_similar_sets

# Each set counts as at least this many bundles when sizing cells.
_BUNDLES_PER_SET = 64

# Once a label has this many cells, pre-clustering them is cheaper than joining all cell pairs.
_MANY_CELLS = 8

# Approximate block size for pairing cell groups that share a prefix bundle.
_PARTIES_PER_BLOCK = 256


def jaccard_join(
    docs: DataFrame,
    *,
    width: int = 5,
    min_percent: int = 75,
    count_links: bool = False,
    cell_sets: int = 512,
    hot_sets: int = 4096,
) -> DataFrame:
    """Link documents that meet the Jaccard threshold, and label each connected component with its smallest id.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words is a single
    shingle. Null or empty texts have an empty set and no links. The threshold is inclusive. Rows with a null id have
    no links and a null component. Repeated rows count as exact duplicates, and rows with the same id share a
    component. Shingles and sets are identified by 64-bit hashes. Texts are never truncated, extra columns are ignored,
    and empty input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. It is scanned twice.
        width: Number of words per shingle.
        min_percent: Two documents are linked if ``100 * intersection >= min_percent * union``.
        count_links: Whether to return ``n_links``. Disabling it gives the same components and makes large ones far
            cheaper.
        cell_sets: Approximate maximum number of sets per cell. Bounds task memory without affecting results.
        hot_sets: Approximate document frequency at which a shingle is salted. Does not affect results.

    Returns:
        One row per input row with ``doc_id``, ``n_shingles``, ``component_id`` and, if requested, ``n_links``: the
        number of other rows it links to, including exact duplicates.
    """
    if width < 1 or cell_sets < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "width and cell_sets must be at least 1, and min_percent above 0 and at most 100"
        )
    texts = select_sanitized_text(docs)
    is_linkable = "doc_id IS NOT NULL AND n_shingles > 0"
    set_stats, hot_shingles = compute_set_statistics(texts, width, hot_sets)
    members = materialize_table(
        with_group_leader(set_stats.filter(is_linkable), "set_id", "doc_id"), "copies"
    )
    sets = members.filter("doc_id = leader").selectExpr(
        "set_id", "leader", "n_shingles AS size", "group_rows AS copies"
    )
    (n_postings,) = sets.selectExpr("coalesce(sum(size), 0)").first()

    bundles = find_shared_bundles(
        texts.filter("doc_id IS NOT NULL"), width, hot_shingles, n_postings
    )
    candidate_sets = _build_set_prefixes(bundles, sets, min_percent)
    assigned_sets = _assign_cells(
        with_columns(candidate_sets, family="bigint(NULL)"), cell_sets
    )
    if (
        not count_links
        and not assigned_sets.filter(f"pieces >= {_MANY_CELLS}").isEmpty()
    ):
        preclustered_sets = candidate_sets.join(
            _find_large_clusters(assigned_sets, min_percent, cell_sets),
            "leader",
            "left",
        )
        assigned_sets = _assign_cells(
            with_columns(
                preclustered_sets, label="IF(family IS NULL, label, xxhash64(family))"
            ),
            cell_sets,
        )
    tile_links = _join_tiles(
        _build_tiles(
            assigned_sets, _find_candidate_group_pairs(assigned_sets, min_percent)
        ),
        min_percent,
    )
    links = materialize_table(
        tile_links.union(
            assigned_sets.filter("family IS NOT NULL").selectExpr(
                "leader", "family", "0L"
            )
        ),
        "links",
    )
    roots = with_columns(connected_components(links), partners="0L")
    leader_aggs = to_aliased_columns(root="min(root)", partners="sum(partners)")
    leader_components = (
        links.unionByName(roots)
        .groupBy(F.col("node").alias("leader"))
        .agg(*leader_aggs)
    )

    clustered_docs = members.join(
        materialize_for_join(leader_components, "linked"), "leader", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, leader) AS component_id",
        "group_rows - 1 + coalesce(partners, 0) AS n_links",
    )
    all_docs = clustered_docs.union(
        set_stats.filter(f"NOT ({is_linkable})").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
    )
    return all_docs if count_links else all_docs.drop("n_links")


def _build_set_prefixes(
    bundles: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return one row per candidate set with its sorted bundles, its ``prefix`` and a blocking key, ``label``.

    A bundle is in the prefix if the suffix weight from that bundle onwards (``rest``) can still meet the overlap
    threshold. Sets with high overlap tend to get the same label.
    """
    sized_bundles = bundles.join(
        sets.dropDuplicates(["set_id"]).hint("merge"), "set_id"
    )
    suffix_window = (
        Window.partitionBy("set_id")
        .orderBy(F.desc("key"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_suffix_weight = sized_bundles.withColumn(
        "rest", F.sum("weight").over(suffix_window)
    )
    with_prefix_flag = with_columns(
        with_suffix_weight, early=f"100 * rest >= {min_percent} * size"
    )
    aggregated_sets = with_prefix_flag.groupBy(
        "set_id", "leader", "size", "copies"
    ).agg(
        *to_aliased_columns(
            bundles="sort_array(collect_list(struct(key, weight)))",
            prefix="collect_list(struct(key, rest)) FILTER (WHERE early)",
            first_hot=f"min(key) FILTER (WHERE early AND key >= {FIRST_HOT_KEY})",
            anchor="min(anchor) FILTER (WHERE early)",
        )
    )
    columns = (
        "bundles.key AS keys",
        "bundles.weight AS weights",
        "prefix",
        "coalesce(first_hot, anchor) AS label",
    )
    return materialize_table(
        aggregated_sets.filter("size(prefix) > 0").selectExpr(
            "set_id", "leader", "size", "copies", *columns
        ),
        "sets",
    )


def _assign_cells(sets: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each set a ``cell`` by label, hash-partitioning labels whose sets are too many or too large for one cell.

    ``party`` identifies a group of cells that are never compared with each other: either a cluster already known to
    be connected (``family``) or a single cell.
    """
    n_cells_sql = f"ceil(sum(greatest(size(keys), {_BUNDLES_PER_SET})) / {cell_sets * _BUNDLES_PER_SET})"
    skewed_labels = (
        sets.groupBy("label")
        .agg(*to_aliased_columns(pieces=n_cells_sql))
        .filter("pieces > 1")
    )
    with_cell_counts = sets.join(
        materialize_for_join(skewed_labels, "crowded"), "label", "left"
    )
    salted_sets = with_columns(
        with_cell_counts, piece="pmod(set_id, coalesce(pieces, 1))"
    )
    return with_columns(
        with_columns(salted_sets, cell="xxhash64(label, piece)"),
        party="IF(family IS NULL, cell, label)",
    )


def _find_large_clusters(
    assigned_sets: DataFrame, min_percent: int, min_sets: int
) -> DataFrame:
    """Return ``leader`` and ``family`` for large clusters found by sparsely pairing cells around skewed labels.

    The cells of a skewed label are joined along a binary tree. Any other cell that shares a bundle with skewed labels
    is joined with one cell of the largest, which catches near-duplicates that were assigned a different label.
    """
    prefix_keys = assigned_sets.selectExpr(
        "party", "label", "piece", "pieces", "explode(prefix.key) AS key"
    )
    hubs = (
        prefix_keys.filter(f"pieces >= {_MANY_CELLS}")
        .groupBy("key")
        .agg(*to_aliased_columns(hub="max(struct(pieces, label))"))
    )
    by_cell = prefix_keys.join(materialize_for_join(hubs, "hubs"), "key").groupBy(
        "party", "label", "piece", "pieces"
    )
    cell_hubs = by_cell.agg(*to_aliased_columns(hub="max(hub)"))
    parent_cell_sql = (
        f"IF(pieces >= {_MANY_CELLS} AND piece > 0, xxhash64(label, piece DIV 2), NULL)"
    )
    hub_cell_sql = (
        "IF(hub.label != label, xxhash64(hub.label, pmod(party, hub.pieces)), NULL)"
    )
    cell_pairs = materialize_table(
        cell_hubs.selectExpr(
            "party", f"explode(array({parent_cell_sql}, {hub_cell_sql})) AS other"
        ),
        "partners",
    )
    tiles = _build_tiles(
        assigned_sets.join(cell_pairs, "party", "left_semi"), cell_pairs.dropna()
    )
    roots = connected_components(
        materialize_table(_join_tiles(tiles, min_percent), "links")
    )
    members = roots.union(roots.select("root", "root").distinct())
    large_clusters = with_group_leader(members, "root", "node").filter(
        F.col("group_rows") >= min_sets
    )
    return materialize_for_join(
        large_clusters.selectExpr("node AS leader", "root AS family"), "families"
    )


def _find_candidate_group_pairs(
    assigned_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the pairs of cell groups (``party``, ``other``) that pass the prefix filter."""
    # At the first bundle two sets share, their overlap is at most either suffix weight (rest). This bounds the size
    # of a matching set, here scaled by the threshold.
    size_bounds = to_aliased_columns(
        room=f"max({100 + min_percent} * rest - {min_percent} * size)",
        need=f"{min_percent} * min(size)",
    )
    prefixes = assigned_sets.selectExpr("party", "size", "inline(prefix)")
    prefix_index = materialize_table(
        prefixes.groupBy("key", "party").agg(*size_bounds), "prefixes"
    )
    skewed_keys = (
        prefix_index.groupBy("key")
        .agg(*to_aliased_columns(blocks=f"ceil(count(*) / {_PARTIES_PER_BLOCK})"))
        .filter("blocks > 1")
    )
    with_block_counts = prefix_index.join(
        materialize_for_join(skewed_keys, "crowded"), "key", "left"
    ).fillna(1, "blocks")
    block_id_sql = "pmod(party, blocks)"
    all_blocks_sql = "explode(sequence(0, blocks - 1))"
    left = with_block_counts.selectExpr(
        "*", f"{block_id_sql} AS row", f"{all_blocks_sql} AS column"
    ).alias("a")
    right = (
        with_block_counts.selectExpr(
            "*", f"{all_blocks_sql} AS row", f"{block_id_sql} AS column"
        )
        .alias("b")
        .hint("merge")
    )
    group_pairs = left.join(right, ["key", "row", "column"])
    is_candidate = "a.party < b.party AND a.room >= b.need AND b.room >= a.need"
    return (
        group_pairs.filter(is_candidate)
        .selectExpr("a.party", "b.party AS other")
        .distinct()
    )


def _build_tiles(assigned_sets: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Return one row per cell pair with their sets as ``stored`` and ``probes``. Self-joins have null ``probes``."""
    cell_aggs = to_aliased_columns(
        stored="collect_list(struct(leader, copies, size, keys, weights))"
    )
    cells = materialize_table(
        assigned_sets.groupBy("party", "cell").agg(*cell_aggs).drop("cell"), "cells"
    ).hint("merge")
    cross_cell_tiles = (
        group_pairs.join(cells, "party")
        .join(cells.toDF("other", "probes"), "other")
        .select("stored", "probes")
    )
    tiles = cross_cell_tiles.unionByName(
        cells.filter("size(stored) > 1").select("stored"), allowMissingColumns=True
    )
    # Tiles are far more expensive than their byte size suggests, so AQE must not coalesce these partitions.
    return tiles.repartition(
        get_shuffle_partitions(assigned_sets),
        F.array_min("stored.leader"),
        F.array_min("probes.leader"),
    )


def _join_tiles(tiles: DataFrame, min_percent: int) -> DataFrame:
    """Run the similarity join within each tile.

    Returns one row per tile and linked set with ``node`` (its leader), ``root`` (the smallest reachable leader) and
    ``partners`` (the number of linked documents).
    """

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["stored"], batch["probes"])
            tile_links = [
                _find_tile_links(stored.as_py(), probes.as_py(), min_percent)
                for stored, probes in rows
            ]
            yield pa.record_batch(
                list(np.concatenate(tile_links, axis=1)),
                names=["node", "root", "partners"],
            )

    return tiles.mapInArrow(join_batches, "node bigint, root bigint, partners bigint")


def _find_tile_links(
    stored: list[dict], probes: list[dict] | None, min_percent: int
) -> np.ndarray:
    members, probe_offset = (stored + probes, len(stored)) if probes else (stored, 0)
    sets = [
        WeightedSet(member["keys"], member["weights"], member["size"])
        for member in members
    ]
    leaders, doc_counts = (
        np.array([member[field] for member in members])
        for field in ("leader", "copies")
    )
    roots = leaders.copy()
    link_counts = np.zeros(len(members), np.int64)
    for set_idx, match_indices in find_similar_sets(
        sets[: len(stored)], sets[probe_offset:], min_percent
    ):
        match_indices = match_indices + probe_offset
        if len(match_indices := match_indices[match_indices > set_idx]):
            link_counts[set_idx] += doc_counts[match_indices].sum()
            link_counts[match_indices] += doc_counts[set_idx]
            if (
                len(
                    roots_to_merge := np.unique(
                        np.append(roots[match_indices], roots[set_idx])
                    )
                )
                > 1
            ):
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return np.stack([leaders, roots, link_counts])[:, link_counts > 0]
