"""An exact Jaccard similarity join of documents in the metric space of their word-shingle sets.

Pivots partition a region into Voronoi cells, triangle-inequality windows replicate the sets near a
boundary, and cells are partitioned recursively until they are small enough to compare exactly
(`jaccard_regions`, `jaccard_space`). A large region that pivots can't split is treated as a single
cluster and joined in slices (`jaccard_clusters`).

Unrelated documents are all at distance 1 from each other and from any pivot, so the triangle
inequality can't separate them. The initial regions therefore come from prefix filtering: two linked
sets must share one of their rarest shingles, and all sets with such a shingle among their rarest
are assigned to the region of one of those sets.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.llm import copies, jaccard_clusters
from newsieve.llm.arrays import RaggedArray, lengths_to_bounds, run_start_mask
from newsieve.llm.components import connected_components, with_min_max
from newsieve.llm.exchange import count_fingerprints
from newsieve.llm.jaccard_regions import RegionLimits, join_regions, split_large_regions
from newsieve.llm.screening import filter_by_decisions
from newsieve.llm.staging import Stage, scratch_tables, staged
from newsieve.llm.texts import MAX_ORDER_ID, row_keys, text_or_empty
from newsieve.llm.words import WordSpans, shingle_hashes

_PROFILE_SCHEMA = (
    "doc_id long, order_id long, text_key long, n_shingles long, set_key binary, "
    "shared array<long>, n_rarest long"
)


def similarity_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set contains
    its distinct n-grams of `shingle_words` words, or its whole word sequence if that is shorter.
    Shingles are compared by 64-bit hashes.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other rows it is linked to). Null, empty
    and blank texts have no shingles and no links. Identical rows are treated like any other
    duplicates, and rows that share only an id are each compared by their own text. Null ids sort
    last, so ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input produces empty output. A task needs up to 16 times the size of its
    longest text in memory.
    """
    components_df = _compute_components(
        docs, shingle_words, threshold, limits, count_links=True
    )
    return components_df.select("doc_id", "n_shingles", _component_id(), "n_links")


def duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Return the same rows as `similarity_join`, without ``n_links``.

    Counting links in a large, loose cluster, such as filled-in forms, requires comparing nearly all
    pairs. Finding its components only requires comparing pairs that aren't already connected.
    """
    components_df = _compute_components(
        docs, shingle_words, threshold, limits, count_links=False
    )
    return components_df.select("doc_id", "n_shingles", _component_id())


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    limits: RegionLimits = RegionLimits(),
) -> DataFrame:
    """Keep the row with the smallest id in each `similarity_join` component, with all its columns.

    Rows with the same id and text are deduplicated. Otherwise, texts without words are always kept.
    """
    keys = ["order_id", "text_key"]
    components_df = _compute_components(
        docs, shingle_words, threshold, limits, count_links=False
    )
    linked_df = components_df.where(F.col("n_links") > 0)
    canonical_df = linked_df.groupBy("component").agg(
        F.min(F.struct(*keys)).alias("first")
    )
    drop_keys_df = (
        linked_df.select(*keys)
        .distinct()
        .join(canonical_df.select("first.*"), keys, "left_anti")
    )

    keyed_df = docs.select(F.struct("*").alias("row"), *row_keys())
    unique_df, non_unique_df = copies.split_by_id_uniqueness(keyed_df, "order_id")
    deduplicated_df = unique_df.union(non_unique_df.dropDuplicates(keys))
    return filter_by_decisions(
        deduplicated_df, staged(drop_keys_df), keys, "left_anti", F.lit(1)
    ).select("row.*")


def shingle_sets(texts: RaggedArray, shingle_words: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    data = texts.values
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    words = WordSpans.of(
        RaggedArray(data + is_upper * np.uint8(32), texts.bounds)
    ).hashes()
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_words - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_lengths), 0)
    shingles = shingle_hashes(
        RaggedArray(padded, lengths_to_bounds(words.lengths + pad_lengths)),
        shingle_words,
    )
    for row in shingles:
        row.sort()
    return shingles.where(
        run_start_mask(shingles.values) | run_start_mask(shingles.owners)
    )


def _compute_components(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    limits: RegionLimits,
    count_links: bool,
) -> DataFrame:
    """Return each row's keys with its ``n_shingles``, ``n_links`` and ``component``.

    If `count_links` is false, ``n_links`` only indicates whether the row has any links.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies in (0, 1]"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    with scratch_tables(docs.sparkSession) as stage:
        profiles_df = stage(
            _build_shingle_profiles(docs, shingle_words, exact_threshold)
        )
        sets_df = stage(_deduplicate_sets(profiles_df))
        regions_df = stage(_assign_initial_regions(stage(_compute_anchors(sets_df))))
        candidates_df = stage(
            _with_shingles(sets_df.drop("rarest").join(regions_df, "tag"), profiles_df)
        )
        links_df = stage(
            _find_links(candidates_df, exact_threshold, limits, stage, count_links)
        )
        roots_df = connected_components(links_df.select("node", "root"), stage)
        summary_df = stage(
            _summarize_nodes(sets_df, links_df, roots_df, exact_threshold)
        )

        result_df = profiles_df.drop("shared", "n_rarest")
        has_set = F.col("set_key").isNotNull()
        result_df = (
            result_df.where(has_set)
            .join(summary_df, "set_key")
            .unionByName(result_df.where(~has_set), True)
        )
        singleton_component = F.struct("order_id", "set_key")
        columns = {
            "component": F.when(F.col("n_links") > 0, F.col("component")).otherwise(
                singleton_component
            ),
            "n_links": F.coalesce("n_links", F.lit(0)),
        }
        return staged(result_df.withColumns(columns).drop("set_key"))


def _component_id() -> Column:
    min_order_id = F.col("component.order_id")
    is_valid_id = F.col("doc_id").isNotNull() | (min_order_id != MAX_ORDER_ID)
    return F.when(is_valid_id, min_order_id).alias("component_id")


def _build_shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return each row's set size and the shingles it shares with any other row, rarest first.

    A link requires an overlap of at least `threshold` of each set. A row with fewer shared shingles
    can't be linked and gets a null ``set_key``. For all other rows, any match must contain one of
    the first ``n_rarest`` shingles.
    """

    def get_shingle_sets(block: pa.Table) -> RaggedArray:
        return shingle_sets(RaggedArray.from_bytes(block["text"]), shingle_words)

    def build_profiles(
        block: pa.Table, sets: RaggedArray, counts: np.ndarray
    ) -> pa.Table:
        min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
        n_rarest = (
            np.diff(lengths_to_bounds(counts > 1)[sets.bounds])
            - np.maximum(min_overlap, 1)
            + 1
        )
        keep_mask = (counts > 1) & np.repeat(n_rarest > 0, sets.lengths)
        shared, set_keys = sets.where(keep_mask), []
        for row, doc_freqs, size in zip(
            shared, RaggedArray(counts[keep_mask], shared.bounds), sets.lengths
        ):
            set_keys.append(
                xxhash.xxh3_128_digest(row, seed=int(size)) if len(row) else None
            )
            row[:] = row[np.argsort(doc_freqs, kind="stable")]
        columns = {
            "n_shingles": sets.lengths,
            "set_key": pa.array(set_keys, pa.binary()),
            "shared": RaggedArray(
                shared.values.view(np.int64), shared.bounds
            ).to_lists(),
            "n_rarest": n_rarest,
        }
        return pa.table(
            {key: block[key] for key in ("doc_id", "order_id", "text_key")} | columns
        )

    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    texts_df = docs.select(doc_id, *row_keys(), text_or_empty().alias("text"))
    return count_fingerprints(
        copies.number_duplicates(texts_df, "order_id"),
        get_shingle_sets,
        build_profiles,
        _PROFILE_SCHEMA,
    )


def _deduplicate_sets(profiles_df: DataFrame) -> DataFrame:
    """Collapse rows with the same set size and the same shared shingles into a single node.

    These rows have the same distance to every other row, so the join needs only one of them. This
    covers exact duplicates, and forms that differ only in their filled-in values.
    """
    by_set_key = profiles_df.where(F.col("set_key").isNotNull()).groupBy("set_key")
    return by_set_key.agg(
        F.struct(F.min("order_id").alias("order_id"), "set_key").alias("node"),
        F.xxhash64("set_key").alias("tag"),
        F.count("*").alias("copies"),
        F.first("n_shingles").alias("n_shingles"),
        F.first(F.size("shared").cast("long")).alias("n_shared"),
        F.first(F.slice("shared", 1, F.col("n_rarest"))).alias("rarest"),
    )


def _with_shingles(sets_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Add ``shared``. Duplicates are dropped before a single shuffle, which the join then reuses."""
    shingles_df = profiles_df.groupBy("set_key").agg(F.first("shared").alias("shared"))
    return sets_df.join(shingles_df, "set_key")


def _compute_anchors(sets_df: DataFrame) -> DataFrame:
    """Return each set's ``anchors``: for each of its rarest shingles, the minimum tag sharing it."""
    rarest_df = sets_df.select("tag", F.explode("rarest").alias("shingle"))
    shared_df = with_min_max(rarest_df, "shingle", "tag").where(
        F.col("lowest") != F.col("highest")
    )
    return shared_df.groupBy("tag").agg(
        F.array_sort(F.collect_set("lowest")).alias("anchors")
    )


def _assign_initial_regions(anchors_df: DataFrame) -> DataFrame:
    """Return each tag's ``regions``, merging regions by majority vote on their members' first anchor.

    The regions of a group of near-duplicates mostly overlap, so merging avoids replicating its sets.
    """
    first_anchor = F.element_at("anchors", 1).alias("home")
    exploded_df = anchors_df.select(
        "tag", first_anchor, F.explode("anchors").alias("anchor")
    )
    top_anchor = F.max_by("home", "count")
    region = F.when(2 * F.max("count") > F.sum("count"), top_anchor).otherwise(
        F.col("anchor")
    )
    votes_df = exploded_df.groupBy("anchor", "home").count()
    anchor_regions_df = votes_df.groupBy("anchor").agg(region.alias("region"))
    # The hint gives each side of the join its own shuffle, which lets Spark split a skewed region.
    by_tag = exploded_df.join(anchor_regions_df.hint("rebalance"), "anchor").groupBy(
        "tag"
    )
    return by_tag.agg(F.array_sort(F.collect_set("region")).alias("regions"))


def _find_links(
    sets_df: DataFrame,
    threshold: Fraction,
    limits: RegionLimits,
    stage: Stage,
    count_links: bool,
) -> DataFrame:
    """Return ``node``, ``root`` and ``n_links`` rows from all regions and clusters."""
    small_regions_df, clusters_df = split_large_regions(
        sets_df, threshold, limits.task_load, stage
    )
    if clusters_df is None:
        return join_regions(small_regions_df, threshold, limits.leaf_size)
    clusters_df = stage(clusters_df)
    if count_links:
        cores_df = stage(jaccard_clusters.assign_central_cores(clusters_df))
        cluster_links_df = jaccard_clusters.count_links(
            clusters_df, cores_df, threshold, limits.task_load
        )
        small_regions_df = jaccard_clusters.with_core(small_regions_df, cores_df)
    else:
        cluster_links_df = jaccard_clusters.find_spanning_links(
            clusters_df, threshold, limits.task_load, stage
        )
    return join_regions(small_regions_df, threshold, limits.leaf_size).unionByName(
        cluster_links_df
    )


def _summarize_nodes(
    sets_df: DataFrame, links_df: DataFrame, roots_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each node's component and per-row link count, including links within the node."""
    external_links_df = links_df.groupBy("node").agg(F.sum("n_links").alias("outside"))
    intersection_size = F.col("n_shared")
    union_size = 2 * F.col("n_shingles") - F.col("n_shared")
    meets_threshold = (
        threshold.denominator * intersection_size >= threshold.numerator * union_size
    )
    n_internal_links = F.when(meets_threshold, F.col("copies") - 1).otherwise(0)
    nodes_df = sets_df.join(external_links_df, "node", "left").join(
        roots_df, "node", "left"
    )
    return nodes_df.select(
        "set_key",
        F.coalesce("root", "node").alias("component"),
        (n_internal_links + F.coalesce("outside", F.lit(0))).alias("n_links"),
    )
