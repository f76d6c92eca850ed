"""Test upload landing, byte-range reads and the processed corpus index.

All uploads in this module are synthetic.
"""

import random
import shutil
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException, StreamingQueryException
from pyspark.sql import functions as F

from newsieve.operators import csv_records
from newsieve.operators.csv_blocks import CsvLimits, blocks_from_files
from newsieve.operators.splits import SplitSizes
from newsieve.operators.upload_files import parse_listed_files
from newsieve.plans import intake, intake_sql
from newsieve.plans.splits import class_split
from newsieve.sources import csv_files, files, processed_corpus
from newsieve.sources.store import AppendTable
from newsieve.streaming.uploads import stream_prepare_uploads
from tests.awkward_rows import HEADER, at
from tests.support import assert_matches_sql, assert_rows, read_rows, collect_rows

UPLOADS_SCHEMA = "file_id bigint, class_name string, csv_text string"


def make_large_upload(seed):
    rng = random.Random(seed)
    fragments = ["é", "😀", "文", ",", '""', "\n", "word "]
    records = (
        f'{n},t,"{"".join(rng.choices(fragments, k=40))}",s\r\n' for n in range(60)
    )
    return f"{HEADER}\r\n{''.join(records)}"


def reassemble_quarantined_texts(quarantine_df):
    """Return the concatenated raw text for each (file_id, record_number, reason)."""
    texts = defaultdict(str)
    for row in quarantine_df.orderBy("record_number", "part").collect():
        texts[row.file_id, row.record_number, row.reason] += row.raw
    return texts


def test_write_uploads_preserves_bytes_across_task_retries(spark, tmp_path):
    rows = [
        (1, "genuine", "a\r\nb"),
        (-2, "fake", ""),
        (3, "../up", "é\n"),
        (1, "fake", "x\n\n"),
    ]

    def fail_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("lost executor")

    uploads_df = (
        spark.createDataFrame(rows, UPLOADS_SCHEMA)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, UPLOADS_SCHEMA)
    )
    csv_files.write_uploads(uploads_df, f"{tmp_path}/landed")
    with pytest.raises(FileExistsError):
        csv_files.write_uploads(uploads_df, f"{tmp_path}/landed")

    copy_dir = Path(shutil.copytree(tmp_path / "landed", tmp_path / "copy 100%"))
    names = ["genuine/1.csv", "fake/-2.csv", "other/3.csv", "fake/1.csv"]
    assert sorted(copy_dir.glob("*/*.csv")) == sorted(copy_dir / name for name in names)
    assert [(copy_dir / name).read_bytes().decode() for name in names] == [
        row[2] for row in rows
    ]

    (copy_dir / "fake" / "9.csv").write_text("not in the manifest")
    expected = [
        (*row[:2], f"file:{copy_dir / n}", len(row[2].encode()))
        for row, n in zip(rows, names)
    ]
    assert_rows(csv_files.list_uploads(spark, str(copy_dir)), expected)


@pytest.mark.parametrize("block_bytes", [1, 7])
def test_byte_range_reads_reconstruct_text_across_partitions(
    spark, tmp_path, block_bytes
):
    content = (
        "\ufeffaé文😀\n".encode() * 9 + b"\x80" * 6 + b"\xf0\x9f broken on purpose \xe6"
    )
    (tmp_path / "1.csv").write_bytes(content)
    blocks_df = blocks_from_files(
        csv_files.list_uploads(spark, str(tmp_path)), block_bytes, 4
    ).rows
    rows = sorted(
        blocks_df.select("place", "content", F.spark_partition_id()).collect()
    )
    assert "".join(row.content for row in rows) == content.decode(errors="replace")
    assert len({row[2] for row in rows}) == 4


def test_file_modified_after_listing_fails_job(spark, out):
    listing_df = csv_files.write_uploads(
        spark.createDataFrame([(1, "fake", HEADER)], UPLOADS_SCHEMA), out
    )
    Path(out, "fake", "1.csv").write_text(f"{HEADER}\n1,a,b")
    with pytest.raises(PythonException, match="was listed with"):
        parse_listed_files(listing_df).collect()


def test_block_parsing_matches_whole_file_parsing(spark, awkward, out):
    rows = [(row[0], row[1], row[3]) for row in read_rows(awkward, "csv_uploads")]
    rows += [
        (901, "fake", make_large_upload(1) + '7,"torn\n8,a,b'),
        (902, "fake", "x" + make_large_upload(2)),
    ]
    uploads_df = spark.createDataFrame(rows, UPLOADS_SCHEMA)
    expected_df = files.checkpoint(csv_records.parse_files(uploads_df))
    listing_df = csv_files.write_uploads(uploads_df, out)
    actual_df = files.checkpoint(
        parse_listed_files(listing_df, CsvLimits(block_bytes=53)).drop("path")
    )
    assert_rows(
        csv_records.filter_valid_records(actual_df),
        collect_rows(csv_records.filter_valid_records(expected_df)),
    )
    assert reassemble_quarantined_texts(
        csv_records.quarantined(actual_df)
    ) == reassemble_quarantined_texts(csv_records.quarantined(expected_df))


def test_large_upload_stream_recovers_from_failure(
    spark, make_data, tmp_path, out, monkeypatch
):
    oversized_record = f'5,"{"very long, " * 300}",b'
    texts = {1: make_large_upload(1), 2: make_large_upload(2), 3: f"{HEADER}\n6,c,d"}
    inbox = tmp_path / "inbox"
    limits = CsvLimits(block_bytes=500, max_record_bytes=1000)

    def write_upload(day, file_id, text):
        (inbox / day / "fake").mkdir(parents=True, exist_ok=True)
        (inbox / day / "fake" / f"{file_id}.csv").write_bytes(text.encode())

    def inject_failure(*args):
        raise OSError("power cut")

    write_upload("monday", 1, texts[1])
    stream_prepare_uploads(spark, "", out, str(inbox), limits)
    write_upload("tuesday", 1, "sent again, and never opened")
    write_upload("tuesday", 2, texts[2])
    write_upload("tuesday", 3, f"{texts[3]}\n{oversized_record}")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(csv_records, "quarantined", inject_failure)
        stream_prepare_uploads(spark, "", out, str(inbox), limits)
    result_df = stream_prepare_uploads(spark, "", out, str(inbox), limits)

    data_dir = make_data(
        csv_uploads=[(file_id, "fake", at(0), text) for file_id, text in texts.items()]
    )
    assert_matches_sql(result_df, intake_sql.LABELLED_RECORDS, data_dir)
    quarantine_df = AppendTable(
        spark, f"{out}/quarantine", csv_records.QUARANTINE_SCHEMA
    ).read()
    assert (
        reassemble_quarantined_texts(quarantine_df)
        == {(3, 2, "too_long"): oversized_record}
        and quarantine_df.count() > 2
    )


@pytest.fixture
def prepared(spark, small, out, monkeypatch):
    """Process the sample uploads into many small byte ranges and return the corpus rows."""
    monkeypatch.setattr(processed_corpus, "RANGE_BYTES", 4000)
    corpus_df = intake.prepare_corpus(spark, small, out)
    assert_matches_sql(corpus_df, intake_sql.PREPARED_CORPUS, small)
    return collect_rows(corpus_df)
