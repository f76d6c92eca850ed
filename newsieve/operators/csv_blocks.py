"""Split CSV files of any size into records by reading blocks in parallel.

A task that starts mid-file doesn't know whether it is inside quotes. The parser has only three
states, so each block is summarized for all three start states. A two-level prefix scan composes the
summaries, first within sections of a file and then across sections, to find each block's actual
start state. Each block is then split once, and only records at block boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsieve.functions import csv_grammar
from newsieve.sources.byte_ranges import with_range_text
from newsieve.sources.files import stored

CHUNKS_PER_BLOCK = 256

# A section has up to 2**10 blocks. This bounds each aggregation group to one section's block
# summaries, or to one summary per section of a file.
SECTION_BITS = 10

# Parser state after a span of text: the `state`, the `number` of completed records, and the bytes
# `carried` over in an incomplete record. A summary holds one such struct per possible start state.
_PARSER_STATE_TYPE = pa.struct(
    {"state": pa.int32(), "number": pa.int64(), "carried": pa.int64()}
)
_SUMMARIES_SCHEMA = "array<array<struct<state: int, number: bigint, carried: bigint>>>"


@dataclass(frozen=True)
class CsvLimits:
    """Limits on how much of a file one task holds in memory.

    Files are read in blocks of `block_bytes`, which does not affect results. A record larger than
    `max_record_bytes` is nearly always the rest of a file after an unclosed quote. It is not
    reassembled, but is quarantined in parts with no text lost. The limit can be raised as far as
    executor memory and Spark's 2 GiB row size limit allow.
    """

    block_bytes: int = 2**22
    max_record_bytes: int = 2**26


@dataclass(frozen=True)
class Blocks:
    """File blocks. `rows` has a `file` struct, an integer block index `place`, and `content`.

    `fetch` adds `content` to any other DataFrame keyed by `file` and `place`.
    """

    rows: DataFrame
    fetch: Callable[[DataFrame], DataFrame]


def blocks_from_chunks(
    chunks: DataFrame, chunks_per_block: int = CHUNKS_PER_BLOCK
) -> Blocks:
    """Concatenate each file's chunks into blocks, each covering a fixed range of `chunk_id`."""
    # A non-nullable key lets all consumers of the blocks reuse one shuffle.
    block_index = F.coalesce(
        F.expr(f"chunk_id div {chunks_per_block}"), F.lit(0)
    ).alias("place")
    sorted_chunks = F.sort_array(F.collect_list(F.struct("chunk_id", "content")))
    rows = chunks.groupBy("file", block_index).agg(
        F.array_join(sorted_chunks["content"], "").alias("content")
    )
    return Blocks(rows, lambda keys_df: rows.join(keys_df, ["file", "place"]))


def blocks_from_files(listing: DataFrame, block_bytes: int, n_tasks: int) -> Blocks:
    """Read the listed files as byte ranges without shuffling text. Listing rows become `file`."""

    def fetch(keys_df: DataFrame) -> DataFrame:
        start = F.col("place") * block_bytes
        repartitioned = keys_df.repartition(n_tasks, "file", "place")
        return with_range_text(
            repartitioned, "content", F.col("file"), start, start + block_bytes
        )

    last_index = F.greatest(F.expr(f"(size - 1) div {block_bytes}"), F.lit(0))
    block_index = F.explode(F.sequence(F.lit(0), last_index)).alias("place")
    return Blocks(
        fetch(listing.select(F.struct("*").alias("file"), block_index)), fetch
    )


def records_from_blocks(blocks: Blocks, max_record_bytes: int) -> DataFrame:
    """Return each `record` with its `file` and 0-based `record_number`, regardless of block size.

    Joining the records with line feeds reproduces the file exactly, so empty lines count as records
    and carriage returns are preserved. A `too_long` record is split across rows ordered by `part`.
    For all other records, `part` is 0.
    """
    text, index = F.col("text"), F.col("index")
    state_prefix = F.get(F.lit(list(csv_grammar.STATE_PREFIXES)), F.col("start.state"))
    texts = csv_grammar.split_records(F.concat(state_prefix, "content"))
    split_df = blocks.fetch(_compute_block_start_states(blocks.rows)).withColumn(
        "texts", texts
    )
    split_df = split_df.withColumns(
        {"n_lead": F.length(state_prefix), "last": F.size("texts") - 1}
    )
    # Bucket fragments by their byte offset within the record, so no bucket exceeds the limit by
    # more than one block, and a first bucket within the limit is a complete record.
    part = F.when(
        index == 0, F.expr(f"start.carried div {max_record_bytes + 1}")
    ).otherwise(0)
    fragments = stored(
        split_df.select("*", F.posexplode_outer("texts").alias("index", "text")).select(
            "file",
            (F.col("start.number") + index).alias("record_number"),
            part.alias("part"),
            F.when(index == 0, F.substr(text, F.col("n_lead") + 1))
            .otherwise(text)
            .alias("record"),
            "place",
            ((index == 0) | (index == F.col("last"))).alias("at_end"),
        )
    )

    sorted_fragments = F.sort_array(F.collect_list(F.struct("place", "record")))
    boundary_groups = fragments.where("at_end").groupBy("file", "record_number", "part")
    reassembled = boundary_groups.agg(
        F.array_join(sorted_fragments["record"], "").alias("record")
    )
    records = (
        fragments.where("NOT at_end").select(reassembled.columns).union(reassembled)
    )
    too_long = (F.col("part") > 0) | (F.octet_length("record") > max_record_bytes)
    return records.withColumn("too_long", too_long)


def _compute_block_start_states(blocks: DataFrame) -> DataFrame:
    """Return each block's `start`: the parser state after all preceding blocks of its file."""
    prefix_scan = F.arrow_udf(_prefix_scan_summaries, _SUMMARIES_SCHEMA)
    summaries = blocks.select("file", "place", _block_summary().alias("summary"))
    sections = summaries.groupBy(
        "file", F.shiftright("place", SECTION_BITS).alias("section")
    ).agg(F.sort_array(F.collect_list(F.struct("place", "summary"))).alias("blocks"))
    section_totals = sections.withColumn(
        "summary", F.element_at(prefix_scan("blocks.summary"), -1)
    )
    by_file = section_totals.groupBy("file").agg(
        F.sort_array(F.collect_list(F.struct("section", "summary"))).alias("sections")
    )

    def exclusive_scan(keys: Column, initial: Column, values: Column) -> Column:
        prefixes = F.slice(
            prefix_scan(F.array_prepend(values, initial)), 1, F.size(keys)
        )
        return F.inline_outer(F.arrays_zip(keys, prefixes))

    states = range(len(csv_grammar.STATE_PREFIXES))
    identity = F.array(
        *(_parser_state_struct(F.lit(state), F.lit(0), F.lit(0)) for state in states)
    )
    preceding = exclusive_scan(
        F.col("sections.section"), identity, F.col("sections.summary")
    )
    section_starts = by_file.select("file", preceding.alias("section", "before"))
    joined = sections.join(section_starts, ["file", "section"])
    preceding = exclusive_scan(
        F.col("blocks.place"), F.col("before"), F.col("blocks.summary")
    )
    start = F.col("so_far")[csv_grammar.FIELD_START].alias("start")
    return joined.select("file", preceding.alias("place", "so_far")).select(
        "file", "place", start
    )


def _block_summary() -> Column:
    def compute_end_state(prefix: Column, records: Column) -> Column:
        partial_record = F.element_at(records, -1)
        n_complete = F.size(records) - 1
        carried = F.octet_length(partial_record) - F.when(
            n_complete == 0, F.length(prefix)
        ).otherwise(0)
        return _parser_state_struct(
            csv_grammar.parser_state_after(partial_record), n_complete, carried
        )

    state_prefixes = F.lit(list(csv_grammar.STATE_PREFIXES))
    records_by_state = F.transform(
        state_prefixes,
        lambda prefix: csv_grammar.split_records(F.concat(prefix, "content")),
    )
    return F.zip_with(state_prefixes, records_by_state, compute_end_state)


def _parser_state_struct(state: Column, number: Column, carried: Column) -> Column:
    counts = number.cast("bigint").alias("number"), carried.cast("bigint").alias(
        "carried"
    )
    return F.struct(state.alias("state"), *counts)


def _prefix_scan_summaries(rows: pa.Array) -> pa.Array:
    """Compute the inclusive prefix scan of each list of summaries by composing them in order."""

    def advance(acc: dict, summary: list[dict]) -> dict:
        transition = summary[acc["state"]]
        carried = transition["carried"] + (
            0 if transition["number"] else acc["carried"]
        )
        return {
            **transition,
            "number": acc["number"] + transition["number"],
            "carried": carried,
        }

    def compose(first: list[dict], second: list[dict]) -> list[dict]:
        return [advance(acc, second) for acc in first]

    composed = [list(accumulate(summaries.as_py(), compose)) for summaries in rows]
    return pa.array(composed, pa.list_(pa.list_(_PARSER_STATE_TYPE)))
