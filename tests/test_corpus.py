"""Tests for corpus storage, quarantined articles and incremental feed merges."""

from newsieve.plans import corpus, corpus_sql
from newsieve.sources.store import get_latest_version_path, read_table
from tests import awkward_rows
from tests.support import assert_matches_sql, assert_rows, read_rows


def test_corpus_is_partitioned_by_label(spark, awkward, out):
    corpus.labelled_corpus(spark, awkward, out)
    genuine_df = spark.read.parquet(
        f"{get_latest_version_path(spark, f'{out}/corpus')}/label=1"
    )
    assert genuine_df.count() == len(read_rows(awkward, "genuine_articles"))


def test_articles_without_text_are_quarantined_with_reason(spark, awkward, out):
    corpus.missing_text_report(spark, awkward, out)
    quarantine_df = read_table(spark, f"{out}/quarantine")
    reasons_df = quarantine_df.where("label = 1").select("article_id", "reason")
    assert_rows(
        reasons_df, [(1, "null_title"), (2, "null_text"), (3, "null_title_and_text")]
    )


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, make_data, awkward, out
):
    tables = awkward_rows.tables()
    class_tables = {
        name: tables[name] for name in ("genuine_articles", "fake_articles")
    }
    feed = sorted(tables["article_feed"], key=lambda row: row[0])
    for batch in (feed[90:], feed[:90], feed[40:120]):
        data = make_data(article_feed=batch, **class_tables)
        merged_df = corpus.merge_feed_into_corpus(spark, data, out, instalments=1)
    assert_matches_sql(merged_df, corpus_sql.MERGED_CORPUS, awkward)
