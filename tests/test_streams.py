"""Test that streaming results are independent of arrival order, failures and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from newsieve.plans import intake_sql
from newsieve.sources import files
from newsieve.sources.store import AppendTable
from newsieve.streaming import feed, feed_sql, logs, logs_sql, uploads
from tests.awkward_rows import HEADER
from tests.support import assert_matches_sql, assert_rows, read_rows, write_rows

# A zero-byte file in the inbox produces no row, so it is neither processed nor quarantined.
QUARANTINE_COUNT_SQL = {
    "csv_uploads": f"""
        SELECT sum(n_too_wide + n_bad_id + (NOT accepted)::INT) AS n
        FROM ({intake_sql.CSV_INTAKE_REPORT}) JOIN csv_uploads USING (file_id)
        WHERE length(csv_text) > 0""",
    "article_feed": """
        SELECT count(DISTINCT event_id) AS n FROM article_feed WHERE title || text IS NULL""",
}


def deliver(inbox, table, batch_name, rows):
    if table != "csv_uploads":
        write_rows(f"{inbox}/{batch_name}.parquet", table, rows)
        return
    for file_id, class_name, _, text in rows:
        class_dir = Path(inbox, batch_name, class_name)
        class_dir.mkdir(parents=True, exist_ok=True)
        (class_dir / f"{file_id}.csv").write_bytes(text.encode())


@pytest.mark.parametrize(
    "job, table, statement, stop_after_commit",
    [
        (
            uploads.stream_prepare_uploads,
            "csv_uploads",
            intake_sql.LABELLED_RECORDS,
            True,
        ),
        (feed.stream_score_feed, "article_feed", feed_sql.FEED_SCORES, False),
        (logs.stream_confusion_counts, "score_log", logs_sql.CONFUSION_COUNTS, False),
        (logs.stream_training_progress, "batch_log", logs_sql.TRAINING_PROGRESS, True),
    ],
    ids=["uploads", "scores", "counts", "progress"],
)
def test_output_is_exactly_once_after_mid_batch_failure(
    spark, awkward, tmp_path, out, monkeypatch, job, table, statement, stop_after_commit
):
    inbox = str(tmp_path / "inbox")
    rows = read_rows(awkward, table)
    original_commit = files.create_if_absent

    def inject_failure(*args):
        if stop_after_commit:
            original_commit(*args)
        raise OSError("power cut")

    deliver(inbox, table, "first", rows[::-2])
    job(spark, awkward, out, inbox)
    deliver(inbox, table, "second", rows[-2::-2] + rows[::5])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(files, "create_if_absent", inject_failure)
        job(spark, awkward, out, inbox)
    assert_matches_sql(job(spark, awkward, out, inbox), statement, awkward)

    if table in QUARANTINE_COUNT_SQL:
        quarantine_df = AppendTable(spark, f"{out}/quarantine", "reason string").read()
        assert_matches_sql(
            quarantine_df.selectExpr("count(reason) n"),
            QUARANTINE_COUNT_SQL[table],
            awkward,
        )


def test_daily_flags_use_utc_regardless_of_session_time_zone(
    spark, awkward, tmp_path, out
):
    inbox = str(tmp_path / "inbox")
    deliver(inbox, "article_feed", "all", read_rows(awkward, "article_feed"))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        result_df = feed.stream_daily_flags(spark, awkward, out, inbox)
        assert_matches_sql(result_df, feed_sql.DAILY_FLAGS, awkward)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_same_file_name_is_allowed_in_both_classes(spark, awkward, tmp_path, out):
    inbox = str(tmp_path / "inbox")
    upload_rows = [
        (1, name, None, f"{HEADER}\n7,{name},story") for name in ("genuine", "fake")
    ]
    deliver(inbox, "csv_uploads", "today", upload_rows)
    result_df = uploads.stream_prepare_uploads(spark, awkward, out, inbox)
    assert_rows(result_df, [(1, 1, 7, "genuine story"), (1, 0, 7, "fake story")])


def test_restarted_backfill_does_not_duplicate_inbox_rows(spark, awkward, out):
    for _ in range(2):
        result_df = logs.stream_training_progress(spark, awkward, out)
    assert spark.read.parquet(f"{out}/inbox").count() == len(
        read_rows(awkward, "batch_log")
    )
    assert_matches_sql(result_df, logs_sql.TRAINING_PROGRESS, awkward)
