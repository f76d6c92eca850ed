"""Tests that per-class exports yield the same articles and quarantine regardless of chunking."""

import csv
import hashlib
import io
import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from newsieve.functions.csv_grammar import NULL_VALUES
from newsieve.operators import csv_blocks
from newsieve.operators.csv_blocks import CsvLimits
from newsieve.operators.splits import with_split
from newsieve.plans import intake
from newsieve.sources.store import get_latest_version_path, read_table
from tests.support import assert_rows, read_rows, collect_rows


def parse_with_csv_module(files):
    """Return the expected articles and rejected records, using `csv` as the reference parser.

    Each row has the class, file name and record number, followed by the title and text for an
    article or the quarantine reason for a rejected record.
    """
    articles, rejected = [], []
    for file_key, content in files.items():
        # The sentinel line parses as a separate record unless the file ends inside quotes.
        buffer = io.StringIO(content.removeprefix("\ufeff") + "\nend", newline="")
        header, *records = csv.reader(buffer)
        if not {"title", "text"} <= set(header):
            rejected.append((*file_key, 0, "wrong_header"))
            continue
        if records.pop() != ["end"]:
            rejected.append((*file_key, len(records) + 1, "torn"))
        for record_number, fields in enumerate(records, 1):
            if len(fields) > len(header):
                rejected.append((*file_key, record_number, "too_wide"))
            elif fields == header:
                rejected.append((*file_key, record_number, "repeated_header"))
            elif fields:
                values = {
                    name: v for name, v in zip(header, fields) if v not in NULL_VALUES
                }
                articles.append(
                    (*file_key, record_number, values.get("title"), values.get("text"))
                )
    return articles, rejected


def reassemble_quarantined_texts(spark, out):
    """Concatenate each quarantined record's parts. A rejected file is keyed as record 0."""
    texts = defaultdict(str)
    for row in (
        read_table(spark, f"{out}/quarantine")
        .orderBy("record_number", "part")
        .collect()
    ):
        record_number = 0 if row.reason == "wrong_header" else row.record_number
        texts[row.class_name, row.file_name, record_number, row.reason] += row.raw
    return texts


def assert_imported(spark, out, files):
    articles, rejected = parse_with_csv_module(files)
    for name in ("genuine", "fake"):
        df = spark.read.parquet(
            f"{get_latest_version_path(spark, out)}/{name}_articles.parquet"
        )
        assert_rows(
            df.drop("article_id"), [row[1:] for row in articles if row[0] == name]
        )
    texts = reassemble_quarantined_texts(spark, out)
    assert sorted(texts) == sorted(rejected)
    for (*file_key, _, reason), text in texts.items():
        content = files[tuple(file_key)]
        assert text == content if reason == "wrong_header" else f"\n{text}" in content
        assert reason != "torn" or content.endswith(text)


@pytest.fixture(scope="module")
def files():
    """Return synthetic exports consisting mostly of characters that are tricky to parse in CSV."""
    rng = random.Random(1)
    fragments = [*'aé😀,,""\n', "\r\n", "NA", ',"', '",']
    files = {
        ("fake", f"fake/{number} .csv"): "title,x,text\n"
        + "".join(rng.choices(fragments, k=900))
        for number in range(12)
    }
    return files | {
        ("genuine", "genuine.csv"): (
            '\ufeff"title",text\r\na 5" disk,b\r\n"x\r\ny",z\r\nA,one, two, three\r\n\r\n'
            'title,text\r\n"said" so,"'
            + 'line ""x""\r\n\n' * 300
            + '"\r\nlast,"never closed\r'
        ),
        ("fake", "fake/deep/other.csv"): "title,body\na,b\n",
        ("fake", "fake/header.csv"): "text,title",
    }


def test_import_handles_arbitrary_chunk_boundaries(spark, make_data, files, out):
    rng, chunks = random.Random(2), []
    for file_key, content in files.items():
        boundaries = sorted(
            [0, 1, 4, len(content), *rng.choices(range(len(content)), k=60)]
        )
        for start, end in pairwise(boundaries):
            chunks.append((len(chunks) * 150 - 999, *file_key, content[start:end]))
    rng.shuffle(chunks)
    intake.import_class_exports(spark, make_data(class_exports=chunks), out)
    assert_imported(spark, out, files)


def test_ids_and_splits_are_independent_of_block_size(spark, files, tmp_path):
    raw_dir, results = tmp_path / "raw exports", []
    for (_, name), content in files.items():
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_bytes(content.encode())
    for size in (3, 2**22):
        corpus_df = intake.import_export_files(
            spark, str(raw_dir), f"{tmp_path}/{size}", CsvLimits(size)
        )
        assert_imported(spark, f"{tmp_path}/{size}", files)
        results.append(with_split(corpus_df))
    assert_rows(results[0], collect_rows(results[1]))
    assert corpus_df.select("article_id").distinct().count() == corpus_df.count()


def make_sample_files(folder):
    files = defaultdict(str)
    for _, class_name, file_name, content in sorted(read_rows(folder, "class_exports")):
        files[class_name, file_name] += content
    return files


def test_imports_sample_exports(spark, small, out):
    intake.import_class_exports(spark, small, out)
    assert_imported(spark, out, make_sample_files(small))


@pytest.mark.parametrize("chunks_per_block", [1, 3, 1000])
def test_oversized_record_is_split_into_bounded_parts(
    spark, monkeypatch, chunks_per_block
):
    monkeypatch.setattr(csv_blocks, "SECTION_BITS", 2)
    texts = [
        "h",
        "8 bytes!",
        "9 bytes!!",
        '"far,\ntoo long' + " é" * 20 + '"\r',
        "",
        "ok",
    ]
    chunks_df = spark.createDataFrame(
        enumerate("\n".join(texts)), ["chunk_id", "content"]
    )
    blocks_df = csv_blocks.blocks_from_chunks(
        chunks_df.withColumn("file", F.lit(1)), chunks_per_block
    )
    rows = (
        csv_blocks.records_from_blocks(blocks_df, 8)
        .orderBy("record_number", "part")
        .collect()
    )
    for record_number, text in enumerate(texts):
        parts = [row for row in rows if row.record_number == record_number]
        assert "".join(row.record for row in parts) == text
        assert {row.too_long for row in parts} == {len(text) > 8}
        assert len(parts) == 1 or len(text) > 8
    assert max(len(row.record) for row in rows) <= 8 + chunks_per_block


def test_imports_wide_exports_and_preserves_rejected_text(spark, make_data, out):
    extra_columns = [f'"column\n{number}"' for number in range(5000)]
    wide_csv = (
        ",".join([*extra_columns, "text", "title"])
        + "\n"
        + "x," * 5000
        + "body,headline"
    )
    unclosed_quote = 'a,"never closed\n' + "more,text\n" * 30_000
    files = {
        "wide.csv": wide_csv,
        "torn.csv": f"title,text\nb,c\n{unclosed_quote}",
        "one.csv": "y" * 10**6,
    }
    chunks = [
        (number * 10**7 + start, "fake", name, content[start : start + 9000])
        for number, (name, content) in enumerate(files.items())
        for start in range(0, len(content), 9000)
    ]
    data = make_data(class_exports=[*chunks, (-1, "satire", "s.csv", "title,text")])
    corpus_df = intake.import_class_exports(
        spark, data, out, CsvLimits(max_record_bytes=100_000)
    )
    assert_rows(corpus_df.select("combined"), [("headline body",), ("b c",)])
    assert reassemble_quarantined_texts(spark, out) == {
        ("fake", "torn.csv", 2, "too_long"): unclosed_quote,
        ("fake", "one.csv", 0, "too_long"): files["one.csv"],
        ("satire", "s.csv", 0, "unknown_class"): "title,text",
    }


def test_text_is_scanned_and_exploded_once(spark, tiny, monkeypatch):
    plans, original_stored = [], csv_blocks.stored

    def capture_plan(df):
        df.collect()
        plans.append(
            df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
        )
        return original_stored(df)

    monkeypatch.setattr(csv_blocks, "stored", capture_plan)
    intake.import_class_exports(spark, tiny)
    (plan,) = plans
    assert plan.count("FileScan") == plan.count("posexplode") == 1
