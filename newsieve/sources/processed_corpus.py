"""Storage for the processed corpus: plain CSV per class, in shuffled order, indexed by position.

CSV with multiline fields is not splittable and does not support random access. The writer therefore
indexes the position range and byte offsets of each chunk of about `RANGE_BYTES`. Readers use this
index to select chunks and distribute them across any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.sources import manifests
from newsieve.sources.byte_ranges import get_task_count
from newsieve.sources.store import get_latest_version_path, new_version
from newsieve.sources.task_files import TaskFileSystem

SCHEMA = "label int, position bigint, article_id bigint, combined string"

RANGE_BYTES = 2**20

_ARROW_FIELDS = {
    "position": pa.int64(),
    "article_id": pa.int64(),
    "combined": pa.string(),
}
_RANGE_COLUMNS = ("start", "end", "first_position", "last_position")


class ProcessedCorpusDataSource(manifests.ManifestDataSource):
    """Writes partitions that are sorted by label and position as ``label=<label>/part-*.csv``.

    The manifest serves as the chunk index. Each file is named after its first position, so task
    retries are idempotent.
    """

    ENTRY = pa.schema(
        {"label": pa.int32(), "path": pa.string()}
        | dict.fromkeys(_RANGE_COLUMNS, pa.int64())
    )

    @classmethod
    def name(cls) -> str:
        """Return the data source name to pass to ``format``."""
        return "newsieve_processed"

    def write_files(
        self, batches: Iterator[pa.RecordBatch], target: TaskFileSystem
    ) -> Iterator[dict]:
        """Write one CSV file per label, with a header and all non-null values quoted."""
        write_options = csv.WriteOptions(
            include_header=False, quoting_style="all_valid"
        )
        range_bytes = int(self.options.get("range_bytes", RANGE_BYTES))
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_into_chunks(batch, range_bytes)
        )
        for label, label_chunks in groupby(
            chunks, lambda chunk: chunk["label"][0].as_py()
        ):
            first_chunk = next(label_chunks)
            path = f"label={label}/part-{first_chunk['position'][0].as_py():015d}.csv"
            with target.create(f"{self.options['path']}/{path}") as stream:
                stream.write(f"{','.join(_ARROW_FIELDS)}\n".encode())
                for chunk in chain([first_chunk], label_chunks):
                    start, positions = stream.tell(), chunk["position"]
                    csv.write_csv(
                        chunk.select(list(_ARROW_FIELDS)), stream, write_options
                    )
                    bounds = (
                        start,
                        stream.tell(),
                        positions[0].as_py(),
                        positions[-1].as_py(),
                    )
                    yield {
                        "label": label,
                        "path": path,
                        **dict(zip(_RANGE_COLUMNS, bounds)),
                    }


def write_processed(corpus: DataFrame, folder: str) -> None:
    """Write a new version of the corpus. Each partition should hold consecutive positions."""
    sorted_df = corpus.select("label", *_ARROW_FIELDS).sortWithinPartitions(
        "label", "position"
    )
    with new_version(corpus.sparkSession, folder) as path:
        manifests.write_with_manifest(
            sorted_df, ProcessedCorpusDataSource, path, range_bytes=RANGE_BYTES
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per chunk with its `label`, `path`, byte range, and first and last position."""
    return manifests.read_manifest(
        spark, ProcessedCorpusDataSource, get_latest_version_path(spark, folder)
    )


def count_articles_by_label(spark: SparkSession, folder: str) -> dict[int, int]:
    """Count articles per label using only the index. Labels with no articles are omitted."""
    return dict(
        read_index(spark, folder).groupBy("label").max("last_position").collect()
    )


def read_processed(
    spark: SparkSession, folder: str, first: int = 1, last: int = 2**63 - 1
) -> DataFrame:
    """Read each class's articles from position `first` to `last`, inclusive.

    Only chunks that overlap the range are read. Quotes, line breaks, and leading and trailing
    whitespace are preserved.
    """

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = TaskFileSystem()
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            table = _parse_chunk(
                file_system.read(entry["path"], entry["start"], entry["end"]), entry
            )
            labels = pa.repeat(pa.scalar(entry["label"], pa.int32()), len(table))
            yield from table.add_column(0, "label", labels).to_batches()

    overlaps_range = (F.col("first_position") <= last) & (
        F.col("last_position") >= first
    )
    chunks_df = read_index(spark, folder).where(overlaps_range)
    scan_stats = chunks_df.select(
        F.count("*"), F.sum(F.col("end") - F.col("start"))
    ).first()
    articles_df = chunks_df.repartition(get_task_count(spark, *scan_stats)).mapInArrow(
        read_chunks, SCHEMA
    )
    return articles_df.where(F.col("position").between(first, last))


def _split_into_chunks(
    batch: pa.RecordBatch, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    bucket_ids = (
        np.cumsum(pc.binary_length(batch["combined"]).fill_null(0)) // range_bytes
    )
    chunk_keys = np.stack([batch["label"], bucket_ids])
    starts = np.flatnonzero(np.diff(chunk_keys, prepend=-1).any(axis=0)).tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _parse_chunk(chunk: bytes, entry: dict) -> pa.Table:
    if len(chunk) != entry["end"] - entry["start"]:
        raise OSError(f"{entry['path']} is shorter than its index says")
    convert_options = csv.ConvertOptions(
        column_types=_ARROW_FIELDS,
        null_values=[""],
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
        check_utf8=False,
    )
    read_options = csv.ReadOptions(
        use_threads=False, block_size=len(chunk), column_names=list(_ARROW_FIELDS)
    )
    parse_options = csv.ParseOptions(newlines_in_values=True)
    table = csv.read_csv(
        pa.BufferReader(chunk), read_options, parse_options, convert_options
    )
    if table["position"][0].as_py() != entry["first_position"]:
        raise OSError(f"{entry['path']} has been changed since its index was written")
    return table
