"""Similarity join over overlapping regions, partitioned by pivots across and then within tasks.

A member row assigns one set, its ``node``, to one ``region``. Its ``earlier`` column lists regions
that also contain the set and take precedence, so a pair that occurs in several regions is counted
only once. Members are read from materialized tables, and all size estimates use ``n_values``, their
shingle count. The shingles themselves are shuffled only to the task that compares them.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsieve.llm import jaccard_space as space
from newsieve.llm.arrays import RaggedArray, lengths_to_bounds
from newsieve.llm.staging import Stage

SET_COLUMNS = ("node", "tag", "copies", "n_shingles", "n_shared", "shared")

_NODE = "struct<order_id: long, set_key: binary>"
_NODE_ORDER = [("node.order_id", "ascending"), ("node.set_key", "ascending")]
LINK_SUMMARY_SCHEMA = f"node {_NODE}, root {_NODE}, n_links long"

# Per-member overhead on top of its shingles: one row and one column in the region's matrices.
MEMBER_LOAD = 2**10


@dataclass(frozen=True)
class RegionLimits:
    """Size limits for partitioning the work. They do not affect the result.

    A region with more than `task_load` shingles is split across tasks, and one with more than
    `leaf_size` sets is split further within its task.
    """

    task_load: int = 2**20
    leaf_size: int = 4


def replicate_to_regions(sets: DataFrame, earlier: Column) -> DataFrame:
    """Explode ``regions`` into member rows. All sets must list their regions in the same order."""
    members = sets.select("*", F.posexplode("regions").alias("rank", "region"))
    earlier = F.concat(earlier, F.slice("regions", 1, F.col("rank"))).alias("earlier")
    return members.select(
        "region", earlier, F.col("n_shared").alias("n_values"), *SET_COLUMNS
    )


def split_large_regions(
    sets: DataFrame, threshold: Fraction, task_load: int, stage: Stage
) -> tuple[DataFrame, DataFrame | None]:
    """Repeatedly split regions that are too large for a task into their Voronoi cells.

    `sets` is a materialized table with each set's initial ``regions``. Returns the members of the
    regions that fit in a task, and the members of oversized regions that pivots cannot split (None
    if no region was oversized). An unsplittable region is a single cluster, and its members carry
    their ``difference`` from its main pivot instead of their shingles.
    """
    members = replicate_to_regions(sets, F.array().cast("array<long>"))
    small_regions = []
    clusters = []
    while True:
        sizes = members.groupBy("region").agg(
            F.count("*").alias("n_members"), n_slices(task_load)
        )
        oversized = stage(sizes.where(F.col("n_slices") > 2))
        if oversized.isEmpty():
            small_regions.append(members)
            break
        small_regions.append(members.join(oversized, "region", "left_anti"))

        assigned = stage(_assign_cells(members.join(oversized, "region"), threshold))
        splittable = stage(_select_splittable_regions(assigned))
        clusters.append(
            assigned.join(splittable, "region", "left_anti").drop("n_slices", "slice")
        )
        if splittable.isEmpty():
            break
        cells = F.transform("cells", lambda cell: F.xxhash64("region", cell)).alias(
            "regions"
        )
        node_regions = assigned.join(splittable, "region", "left_semi").select(
            "node", "earlier", cells
        )
        members = replicate_to_regions(
            stage(node_regions.join(sets.drop("regions"), "node")), F.col("earlier")
        )
    return _union(small_regions), _union(clusters) if clusters else None


def join_regions(members: DataFrame, threshold: Fraction, leaf_size: int) -> DataFrame:
    """Self-join each region and return its `summarize_links` rows. Each must fit in one task."""

    def join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("tag")
        return summarize_links(
            region, space.join(_to_shingle_sets(region), threshold, leaf_size)
        )

    return members.groupBy("region").applyInArrow(join_region, LINK_SUMMARY_SCHEMA)


def summarize_links(region: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Return the region-local component ``root`` and ``n_links`` of each linked ``node``.

    Individual pairs are never emitted. The roots preserve connectivity, and a node's link counts
    across regions sum to the number of documents in other nodes that it is linked to.
    """
    earlier = RaggedArray.from_lists(region["earlier"])
    counted_links = adjacency & (space.intersection_sizes(earlier, earlier) == 0)
    n_links = counted_links @ region["copies"].to_numpy()

    order = pc.sort_indices(region.flatten(), _NODE_ORDER).to_numpy()
    roots = space.component_roots(adjacency[np.ix_(order, order)])
    nodes = region["node"].take(order)
    summary = pa.table(
        {"node": nodes, "root": nodes.take(roots), "n_links": n_links[order]}
    )
    return summary.filter(adjacency.any(axis=1)[order])


def n_slices(task_load: int) -> Column:
    """Return an aggregate for the number of slices needed so that any two fit in one task."""
    load = F.sum(F.col("n_values") + MEMBER_LOAD)
    return F.least(F.ceil(2 * load / task_load), F.count("*")).alias("n_slices")


def assign_slice() -> Column:
    """Hash-partition each member into one of ``n_slices`` slices."""
    return F.pmod(F.xxhash64("region", "node"), F.col("n_slices"))


def explode_slices(count_col: str = "n_slices") -> Column:
    """Generate one row per slice index, from 0 up to but excluding the value of `count_col`."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))


def _assign_cells(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace each member's shingles with its ``cells``, ``central`` cell and ``difference``.

    Pivots are chosen from a sample and replicated to every slice of their region.
    """

    def select_pivots(sample: pa.Table) -> pa.Table:
        pivots = space.choose_pivots(_to_shingle_sets(sample.sort_by("tag")), threshold)
        keys = sample.select(["region", "n_slices"])[: len(pivots)]
        return keys.append_column("pivot", pivots.to_lists()).append_column(
            "cell", pa.array(np.arange(len(pivots)))
        )

    def assign_to_cells(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        sets = _to_shingle_sets(rows)
        pivots = RaggedArray.from_lists(pivots.sort_by("cell")["pivot"])
        pivot_distances = space.jaccard_distances(sets, space.ShingleSets.whole(pivots))
        cell_mask = space.cells(pivot_distances, threshold)
        not_central = ~space.is_central(pivot_distances.min(axis=1), threshold)
        new_columns = {
            "cells": RaggedArray(
                np.nonzero(cell_mask)[1], lengths_to_bounds(cell_mask.sum(axis=1))
            ).to_lists(),
            "central": pa.array(pivot_distances.argmin(axis=1), mask=not_central),
            "difference": space.symmetric_differences(
                sets.shared, next(iter(pivots))
            ).to_lists(),
        }
        return pa.table(
            {name: rows[name] for name, _ in passthrough_fields} | new_columns
        )

    sample_rank = F.row_number().over(Window.partitionBy("region").orderBy("tag"))
    sample = members.withColumn("draw", sample_rank).where(
        F.col("draw") <= space.PIVOT_SAMPLE_SIZE
    )
    pivots = (
        sample.groupBy("region")
        .applyInArrow(
            select_pivots, "region long, n_slices long, pivot array<long>, cell long"
        )
        .withColumn("slice", explode_slices())
    )
    sliced = members.withColumn("slice", assign_slice())
    passthrough_fields = sliced.drop("shared").dtypes
    cogrouped = sliced.groupBy("region", "slice").cogroup(
        pivots.groupBy("region", "slice")
    )
    columns = ", ".join(f"{name} {dtype}" for name, dtype in passthrough_fields)
    schema = f"{columns}, cells array<long>, central long, difference array<long>"
    return cogrouped.applyInArrow(assign_to_cells, schema)


def _select_splittable_regions(assigned: DataFrame) -> DataFrame:
    """Return the regions whose split into cells sufficiently reduces the candidate pairs."""
    cells = assigned.select("region", "n_members", F.explode("cells").alias("cell"))
    pair_ratio = F.sum((F.col("count") / F.col("n_members")) ** 2).alias("share")
    region_ratios = (
        cells.groupBy(*cells.columns).count().groupBy("region").agg(pair_ratio)
    )
    return region_ratios.where(F.col("share") <= space.MAX_SPLIT_PAIR_RATIO).select(
        "region"
    )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _to_shingle_sets(members: pa.Table) -> space.ShingleSets:
    return space.ShingleSets(
        RaggedArray.from_lists(members["shared"]), members["n_shingles"].to_numpy()
    )
