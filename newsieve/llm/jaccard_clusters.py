"""Similarity join for clusters: oversized regions whose members are all near the same pivots.

Each member is shuffled as its symmetric difference from the cluster's pivot, a small fraction of
its shingles. The cluster is partitioned into slices, and each pair of slices forms a tile unless
both belong to the same *core*, a subset whose members need no pairwise comparison. Members outside
all cores are compared with every slice, so the cost is proportional to the cluster size times the
number of non-core slices.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsieve.llm import jaccard_regions as regions
from newsieve.llm import jaccard_space as space
from newsieve.llm.arrays import RaggedArray
from newsieve.llm.components import connected_components
from newsieve.llm.staging import Stage

_COLUMNS = (
    "region",
    "earlier",
    "node",
    "copies",
    "n_shingles",
    "n_shared",
    "difference",
)
_NO_CORE = 0


def assign_central_cores(clusters: DataFrame) -> DataFrame:
    """Assign one ``core`` to each set that is central to a pivot, using its largest cluster.

    By the triangle inequality, all sets in such a core are pairwise linked.
    """
    core_id = F.max_by(F.xxhash64("central", "region"), F.struct("n_members", "region"))
    central_members = clusters.where(F.col("central").isNotNull())
    return central_members.groupBy("node", "copies").agg(core_id.alias("core"))


def with_core(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Add ``core`` and append it to ``earlier``, so it takes precedence over every region."""
    core = F.col("core")
    columns = {
        "earlier": F.concat("earlier", F.array_compact(F.array(core))),
        "core": F.coalesce(core, F.lit(_NO_CORE)),
    }
    return members.join(cores.select("node", "core"), "node", "left").withColumns(
        columns
    )


def count_links(
    clusters: DataFrame, cores: DataFrame, threshold: Fraction, task_load: int
) -> DataFrame:
    """Return `summarize_links` rows for all cluster pairs, given `assign_central_cores` output."""
    totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    # The hint gives each join side its own shuffle, which lets Spark split a skewed core.
    intra_core_links = cores.join(totals.hint("rebalance"), "core").select(
        "node", "root", (F.col("total") - F.col("copies")).alias("n_links")
    )
    tiles = _tiles(with_core(_select_differences(clusters), cores), task_load)
    return _join_tiles(tiles, threshold).unionByName(intra_core_links)


def find_spanning_links(
    clusters: DataFrame, threshold: Fraction, task_load: int, stage: Stage
) -> DataFrame:
    """Return `summarize_links` rows for enough pairs to preserve the connected components.

    Each slice is first compared with the cluster's hubs, the members nearest to its pivot, which
    have the most links. Large components from that pass become cores, since further links within
    a component cannot change connectivity.
    """
    members = _select_differences(clusters)
    n_hubs = max(task_load // (2 * regions.MEMBER_LOAD), 1)
    hub_links = stage(
        _join_tiles(_pair_slices_with_hubs(members, n_hubs, task_load), threshold)
    )
    roots = connected_components(hub_links.select("node", "root"), stage)

    large_roots = stage(
        roots.groupBy("root").count().where(F.col("count") >= n_hubs).select("root")
    )
    cores = roots.join(large_roots, "root").unionByName(
        large_roots.withColumn("node", F.col("root"))
    )
    tiles = _tiles(
        with_core(members, cores.withColumn("core", F.xxhash64("root"))), task_load
    )
    return hub_links.unionByName(_join_tiles(tiles, threshold))


def _select_differences(clusters: DataFrame) -> DataFrame:
    return clusters.select(*_COLUMNS, F.size("difference").alias("n_values"))


def _pair_slices_with_hubs(
    members: DataFrame, n_hubs: int, task_load: int
) -> DataFrame:
    """Build one region per slice, adding up to one slice's worth of the cluster's hubs."""
    slice_counts = members.groupBy("region").agg(regions.n_slices(task_load))
    sliced = members.join(slice_counts.hint("rebalance"), "region")
    distance_window = Window.partitionBy("region").orderBy("n_values", "node")
    cumulative_load = F.sum(F.col("n_values") + regions.MEMBER_LOAD).over(
        distance_window
    )
    hubs = (
        sliced.withColumn("rank", F.row_number().over(distance_window))
        .where(F.col("rank") <= n_hubs)
        .withColumn("load", cumulative_load)
        .where(2 * F.col("load") <= task_load)
        .select(*sliced.columns, regions.explode_slices().alias("slice"))
        .where(F.col("slice") != regions.assign_slice())
    )
    slices_with_hubs = sliced.withColumn("slice", regions.assign_slice()).unionByName(
        hubs
    )
    return slices_with_hubs.withColumn("region", F.xxhash64("region", "slice"))


def _tiles(clusters: DataFrame, task_load: int) -> DataFrame:
    """Partition clusters into slices and build a region per slice pair not in the same core.

    Pairs within a slice are counted in that slice's diagonal tile (the slice paired with itself).
    """
    parts = clusters.groupBy("region", "core").agg(regions.n_slices(task_load))
    all_parts = F.collect_list(F.struct("core", "n_slices")).over(
        Window.partitionBy("region")
    )
    core = F.col("core")
    partners = F.filter(
        "partners", lambda part: (part["core"] != core) | (core == _NO_CORE)
    )
    parts = parts.withColumn("partners", all_parts).withColumn("partners", partners)
    replicated = (
        clusters.join(parts, ["region", "core"])
        .withColumn("partner", F.explode("partners"))
        .withColumn("slice", regions.explode_slices("partner.n_slices"))
    )
    own_key = F.xxhash64(core, regions.assign_slice())
    partner_key = F.xxhash64("partner.core", "slice")
    diagonal_tile = F.array(F.xxhash64("region", own_key, own_key))
    columns = {
        "region": F.xxhash64(
            "region", F.least(own_key, partner_key), F.greatest(own_key, partner_key)
        ),
        "earlier": F.concat(
            "earlier",
            F.when(own_key == partner_key, F.array()).otherwise(diagonal_tile),
        ),
    }
    return replicated.withColumns(columns)


def _join_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        sizes = (tile[name].to_numpy() for name in ("n_shared", "n_shingles"))
        differences = RaggedArray.from_lists(tile["difference"])
        return regions.summarize_links(
            tile, space.link_matrix_from_differences(differences, *sizes, threshold)
        )

    return (
        tiles.select(*_COLUMNS)
        .groupBy("region")
        .applyInArrow(join_tile, regions.LINK_SUMMARY_SCHEMA)
    )
