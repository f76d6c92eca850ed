"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re

import pytest
from newsieve.operators.splits import with_split
from newsieve.plans import run_reports, words
from newsieve.session import core_count, spread
from newsieve.sources.tables import split_by_arrival_time, read_input


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_repartitions_only_scans_with_few_partitions(spark, plan_of):
    assert "Exchange" in plan_of(spread(spark.range(0, 100, 1, 1), "id"))
    assert "Exchange" not in plan_of(
        spread(spark.range(0, 100, 1, 3 * core_count(spark)), "id")
    )


@pytest.mark.parametrize(
    "job",
    [words.word_tokens, words.term_counts, words.count_features, words.vocab_coverage],
)
def test_text_is_tokenised_once(spark, tiny, plan_of, job):
    assert plan_of(job(spark, tiny)).count("regexp_extract_all") == 1


@pytest.mark.parametrize("job", [run_reports.batch_loss, run_reports.roc_auc])
def test_windows_avoid_sorting_entire_groups(spark, tiny, plan_of, job):
    plan = plan_of(job(spark, tiny))
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("_slice" in window for window in windows)
    assert "SinglePartition" not in plan


def test_trigrams_are_shuffled_once(spark, tiny, plan_of):
    assert (
        plan_of(words.trigram_presence(spark, tiny)).count("hashpartitioning(trigram")
        == 1
    )


def test_batches_cover_table_and_push_down_time_filters(spark, small, plan_of):
    feed_df = read_input(spark, small, "article_feed")
    batches = split_by_arrival_time(feed_df, "received_at", 3)
    sizes = [batch_df.count() for batch_df in batches]
    assert sum(sizes) == feed_df.count() and min(sizes) > sum(sizes) / 4
    assert "GreaterThan(received_at" in plan_of(batches[1])
    assert "LessThanOrEqual(received_at" in plan_of(batches[1])


def test_worst_errors_applies_filter_and_limit_before_shuffle(spark, tiny, plan_of):
    plan = plan_of(run_reports.worst_errors(spark, tiny))
    assert "row_number(), 10, Partial" in plan
    assert "EqualTo(split,dev)" in plan
