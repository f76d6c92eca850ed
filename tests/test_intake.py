"""Tests for raw CSV parsing and the side outputs of the ingestion jobs."""

import csv
import io
import random
from collections import Counter
from pathlib import Path

from newsieve.functions.csv_grammar import NULL_VALUES
from newsieve.plans import intake, intake_sql
from newsieve.sources.store import read_table
from tests.awkward_rows import HEADER, at
from tests.support import assert_matches_sql, assert_rows, collect_rows


def test_parses_mixed_quoting_and_line_endings(spark, make_data, out):
    # Generate random fields from characters that are tricky to parse in CSV.
    rng = random.Random(1)
    fragments = [
        *"ab ,\"\n\\#'\t\x00é😀",
        '""',
        "NA",
        chr(0x2028),
        chr(0x85),
        chr(0xFEFF),
        chr(0xFFFF),
    ]
    uploads, expected = [], []
    for file_id in range(150):
        buffer = io.StringIO()
        buffer.write(HEADER + "\n")
        for article_id in range(10):
            fields = [
                "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(3)
            ]
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            line_ending = rng.choice(["\n", "\r\n"])
            csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(
                [article_id, *fields]
            )
            values = [None if field in NULL_VALUES else field for field in fields]
            expected.append((file_id, "fake", article_id, *values))
        uploads.append((file_id, "fake", at(0), buffer.getvalue()))
    data = make_data(csv_uploads=uploads)
    assert_rows(intake.read_class_csv(spark, data, out), expected)
    assert_matches_sql(
        intake.prepare_corpus(spark, data, out), intake_sql.PREPARED_CORPUS, data
    )


def test_rejected_records_are_quarantined_with_reason(spark, awkward, out):
    expected = Counter()
    for row in intake.csv_intake_report(spark, awkward, out).collect():
        expected[row.file_id, "wrong_header"] = int(not row.accepted)
        expected[row.file_id, "too_wide"] = row.n_too_wide
        expected[row.file_id, "bad_id"] = row.n_bad_id
    quarantined_rows = read_table(spark, f"{out}/quarantine").collect()
    assert Counter((row.file_id, row.reason) for row in quarantined_rows) == expected
    reasons = {row.raw: row.reason for row in quarantined_rows}
    assert (reasons["1,a,b,c,"], reasons["x1,a,b,c"]) == ("too_wide", "bad_id")


def test_rerunning_prepare_corpus_replaces_processed_files(spark, make_data, out):
    def make_upload(file_id, class_name, record):
        return file_id, class_name, at(0), f"{HEADER}\n{record}"

    intake.prepare_corpus(
        spark, make_data(csv_uploads=[make_upload(1, "fake", "1,old,text")]), out
    )
    new_uploads = [
        make_upload(2, "genuine", '2," a ""b""","c\nd "'),
        make_upload(3, "fake", "3,e\nbad,f,g"),
    ]
    result_df = intake.prepare_corpus(spark, make_data(csv_uploads=new_uploads), out)
    assert_rows(result_df, [(1, 1, 2, ' a "b" c\nd '), (0, 1, 3, None)])
    quarantine_df = read_table(spark, f"{out}/quarantine").drop("path")
    assert_rows(quarantine_df, [(3, "fake", 2, 0, "bad_id", "bad,f,g")])
    (csv_path,) = Path(out).glob("processed/v00000002-*/label=1/*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.DictReader(csv_file)) == [
            {"position": "1", "article_id": "2", "combined": ' a "b" c\nd '}
        ]


def test_rejected_upload_is_quarantined_with_its_file_id(spark, make_data, out):
    uploads = [(77, "fake", at(0), "id,body"), (78, "fake", at(0), "")]
    intake.prepare_corpus(spark, make_data(csv_uploads=uploads), out)
    quarantine_df = read_table(spark, f"{out}/quarantine").select("file_id", "reason")
    assert_rows(quarantine_df, [(77, "wrong_header"), (78, "wrong_header")])


def test_prepare_corpus_and_intake_report_quarantine_same_records(
    spark, make_data, awkward, tmp_path
):
    # Synthetic uploads: one with a repeated header, one with an unclosed quote, and a large one.
    bodies = [
        f"1,a,b\n{HEADER}\n2,c,d",
        '3,e,f\n4,t,"torn\n5,g,h',
        f"6,i,{'j' * 300_000}\nbad,k,l",
    ]
    uploads = [(n, "fake", at(0), f"{HEADER}\n{body}") for n, body in enumerate(bodies)]
    for name, data in (("awkward", awkward), ("own", make_data(csv_uploads=uploads))):
        report_dir = tmp_path / name / "report"
        prepared_dir = tmp_path / name / "prepared"
        intake.csv_intake_report(spark, data, str(report_dir))
        valid_df = intake.prepare_corpus(spark, data, str(prepared_dir))
        quarantine_df = read_table(spark, f"{prepared_dir}/quarantine").drop(
            "path", "class_name"
        )
        reported_df = read_table(spark, f"{report_dir}/quarantine").drop(
            "uploaded_at", "class_name"
        )
        assert_rows(quarantine_df, collect_rows(reported_df))
    reasons_df = quarantine_df.select("file_id", "record_number", "reason")
    assert_rows(reasons_df, [(0, 2, "bad_id"), (1, 2, "torn"), (2, 2, "bad_id")])
    assert_rows(valid_df.select("article_id"), [(1,), (2,), (3,), (6,)])
