"""Tests for WARC reading and writing, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import http.client
import io
import os
import random
import zlib

import pytest
from pyspark.errors import PythonException

from newsieve.llm.warc import list_archives, read_archives, write_archives
from newsieve.llm.warc_records import serialize_record, read_records
from tests.llm.corpora import sort_rows, with_conflicting_columns
from tests.support import read_rows

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
LARGE_PAYLOAD = random.Random(1).randbytes(2**20).hex()


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def digest(html):
    return (
        "sha1:"
        + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    )


def read_faults(*members):
    return [record.fault for record in read_records(io.BytesIO(b"".join(members)))]


def test_round_trip_with_revisits_and_edge_cases(spark, tmp_path):
    rows_with_original_ids = [
        ((1, "http://a.example/", "same"), 9),
        ((None, None, "same"), 9),
        ((9, "http://b.example/é\r\nWARC-Type: x", "same"), None),
        ((2, "u", None), 3),
        ((3, "", ""), None),
        ((4, "u", RECORD_LIKE_PAYLOAD), None),
        *[((5, "u", LARGE_PAYLOAD), None)] * 2,
    ]
    folder = tmp_path / "a crawl"
    pages_df = with_conflicting_columns(
        pages(spark, [row for row, _ in rows_with_original_ids])
    )
    write_archives(pages_df, str(folder), file_bytes=2**19)
    (folder / "left-by-a-failed-task.warc.gz").write_bytes(b"\x1f\x8b")
    records = read_archives(list_archives(spark, str(folder))).collect()

    def build_expected_record(row, original_id):
        payload = (row[2] or "").encode()
        type_and_payload = ("revisit", None) if original_id else ("response", payload)
        return row[0], original_id, len(payload), digest(row[2]), *type_and_payload

    assert sort_rows(
        (
            r.page_id,
            r.refers_to,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.payload,
        )
        for r in records
    ) == sort_rows(build_expected_record(*pair) for pair in rows_with_original_ids)

    records_by_page_id = {record.page_id: record for record in records}
    assert records_by_page_id[1].refers_to_record == records_by_page_id[9].record_id
    assert records_by_page_id[9].url == "http://b.example/%C3%A9%0D%0AWARC-Type:%20x"
    for record in records:
        bytes_from_offset = (folder / os.path.basename(record.path)).read_bytes()[
            record.offset :
        ]
        member = zlib.decompressobj(31).decompress(bytes_from_offset)
        assert (
            member.startswith(b"WARC/1.1\r\n") and member.count(b"WARC-Record-ID") == 1
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    records_df = read_archives(
        write_archives(pages(spark, rows), out, min_revisit_bytes=3)
    )
    original_ids = dict(records_df.select("page_id", "refers_to").collect())
    assert original_ids == {1: None, 2: None, 3: 4, 4: None}


def test_handles_null_paths_duplicate_paths_and_empty_files(spark, tmp_path):
    (tmp_path / "one.warc.gz").write_bytes(
        serialize_record({"WARC-Type": "resource"}, b"hi", 6)
    )
    (tmp_path / "empty.warc.gz").touch()
    paths = [(f"{tmp_path}/{name}.warc.gz",) for name in ("one", "one", "empty")]
    archives_df = with_conflicting_columns(
        spark.createDataFrame([*paths, (None,)], "path string")
    )
    assert [record.payload for record in read_archives(archives_df).collect()] == [
        b"hi",
        b"hi",
    ]


def test_empty_table(spark, out):
    assert read_archives(write_archives(pages(spark, []), out)).collect() == []


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"hello", b"jello", "warc-block-digest doesn't match"),
        (
            b"Payload-Digest: sha1:V",
            b"Payload-Digest: sha1:A",
            "warc-payload-digest doesn't match",
        ),
        (
            b"Length: 5",
            b"Length: 4",
            "the member doesn't end where Content-Length says",
        ),
        (
            b"Length: 5",
            b"Length: 999999999999",
            "the member doesn't end where Content-Length says",
        ),
        (b"Length: 5", b"Length: x", "the version line or Content-Length is missing"),
        (b"\r\n\r\n", b"\n\n", "the header doesn't end"),
    ],
)
def test_reports_corrupt_record_and_continues_reading(old, new, fault):
    valid = serialize_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest("hello")}, b"hello", 6
    )
    corrupt = gzip.compress(gzip.decompress(valid).replace(old, new))
    assert read_faults(valid, corrupt, valid) == [None, fault, None]


def test_corrupt_gzip_member_does_not_affect_other_records():
    valid = serialize_record({"WARC-Type": "resource"}, LARGE_PAYLOAD.encode(), 1)
    for corrupt in (
        valid[:-3],
        valid[:-8] + bytes(8),
        b"no gzip \x1f\x8b\x08 at all",
        valid[:999],
    ):
        for n_trailing in (0, 2):
            first, fault, *trailing = read_faults(valid, corrupt, *[valid] * n_trailing)
            assert [first, *trailing] == [None] * (1 + n_trailing)
            assert fault.startswith("broken compression")


def test_reads_arbitrarily_long_header():
    (record,) = read_records(
        io.BytesIO(serialize_record({"WARC-Target-URI": "u" * 2**26}, b"hi", 1))
    )
    assert (len(record.fields["warc-target-uri"]), record.payload) == (2**26, b"hi")


def test_sample_archives_are_readable_with_standard_library(spark, small, tmp_path):
    rows = read_rows(small, "pages")
    rows += [(-1 - page_id, url, html) for page_id, url, html in rows[::9]]
    write_archives(pages(spark, rows), str(tmp_path))
    responses, revisits = {}, []
    for path in tmp_path.glob("*.warc.gz"):
        with gzip.open(path) as archive:
            while version := archive.readline():
                header = http.client.parse_headers(archive)
                block = archive.read(int(header["Content-Length"]))
                assert (version, archive.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                assert header["WARC-Block-Digest"] == digest(block.decode())
                if header["WARC-Type"] == "revisit":
                    revisits.append(
                        (header["WARC-Refers-To"], header["WARC-Payload-Digest"])
                    )
                    continue
                payload = block.partition(b"\r\n\r\n")[2].decode()
                assert header["WARC-Payload-Digest"] == digest(payload)
                responses[header["WARC-Record-ID"]] = payload

    htmls = [html or "" for _, _, html in rows]
    assert sorted(responses.values()) == sorted(set(htmls)) and revisits
    assert all(
        digest(responses[record_id]) == checksum for record_id, checksum in revisits
    )
    assert sorted(
        [*responses.values(), *(responses[r] for r, _ in revisits)]
    ) == sorted(htmls)


def test_lists_and_validates_third_party_archives(spark, tmp_path):
    checksum = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest:\r\n sha-256:{checksum}\r\n"
    members = [
        f"{header}content-length: 2\r\n\r\n{body}\r\n\r\n" for body in ("hi", "ho")
    ]
    (tmp_path / "x.warc.gz").write_bytes(
        b"".join(gzip.compress(m.encode()) for m in members)
    )
    archives_df = list_archives(spark, str(tmp_path))
    permissive_df = read_archives(archives_df, strict=False).select("payload", "fault")
    assert permissive_df.collect() == [
        (b"hi", None),
        (None, "warc-block-digest doesn't match"),
    ]
    with pytest.raises(PythonException, match="doesn't match"):
        read_archives(archives_df).collect()
