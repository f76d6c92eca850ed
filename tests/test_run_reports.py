"""Tests for run reports: hand-computed cases, approximate thresholds and republishing."""

import math
import re
from collections import defaultdict

import pytest

from newsieve.operators import run_logs
from newsieve.plans import run_reports
from tests.awkward_rows import NAN
from tests.support import assert_rows, read_rows, collect_rows


def score_log(*entries, run_id=1):
    return [
        (100 * run_id + i, run_id, "cnn", "dev", i, *entry)
        for i, entry in enumerate(entries)
    ]


def test_handles_boundary_and_invalid_scores(spark, make_data):
    entries = score_log((1, 0.0), (1, 0.5), (7, 1.0), (1, NAN), (0, 3.5), (None, 0.5))
    data = make_data(score_log=entries)
    expected = [
        (100, 1.0, 0, False, 100.0),
        (101, 1.0, 1, True, math.log(2)),
        (102, 0.0, 1, False, 100.0),
        (103, 1.0, 0, False, None),
        (104, 0.0, 1, False, None),
    ]
    assert_rows(run_reports.prediction_and_loss(spark, data), expected)
    endpoints_df = (
        run_reports.threshold_curve(spark, data)
        .where("i in (0, 99)")
        .drop("run_id", "model")
    )
    assert_rows(endpoints_df, [(0, 0.0, 2 / 3, 0.0, 0.4), (99, 1.0, 0.0, 0.0, 0.0)])


def test_roc_auc_counts_ties_as_half(spark, make_data):
    data = make_data(
        score_log=score_log((1, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (0, NAN))
    )
    assert_rows(run_reports.roc_auc(spark, data), [(1, "cnn", "dev", 2, 2, 3.5 / 4)])


@pytest.mark.parametrize("data", ["small", "awkward"])
def test_recall_thresholds_are_within_rank_error_bound(spark, request, data):
    folder = request.getfixturevalue(data)
    groups = defaultdict(dict)
    for score_id, run_id, model, split, _, label, score, _ in read_rows(
        folder, "score_log"
    ):
        if split == "dev" and label == 1 and score is not None and 0 <= score <= 1:
            groups[run_id, model][score_id] = score
    result = collect_rows(run_reports.approx_recall_thresholds(spark, folder))
    expected_keys = [
        (*group, percent) for group in sorted(groups) for percent in (90, 95, 99)
    ]
    assert sorted(row[:3] for row in result) == expected_keys
    for run_id, model, percent, n, threshold in result:
        scores = sorted(groups[run_id, model].values())
        ranks = [rank for rank, score in enumerate(scores, 1) if score == threshold]
        assert n == len(scores)
        assert (
            min(abs(rank - n * (100 - percent) / 100) for rank in ranks)
            <= 0.002 * n + 1
        )


def test_republishing_run_overwrites_only_its_rows(spark, make_data, out):
    initial_data = make_data(
        score_log=score_log((1, 1.0)) + score_log((1, 1.0), run_id=2),
        batch_log=[(1, 1, "rnn", 1, "train", 32, 0.5, 16)],
    )
    assert run_reports.publish_runs(spark, initial_data, out).count() == 6
    updated_data = make_data(
        score_log=score_log((1, NAN)) + score_log((1, 0.0), run_id=2), batch_log=[]
    )
    expected = [
        (1, "cnn", "final", 0, "dev", "accuracy", 0.0),
        (2, "cnn", "final", 0, "dev", "accuracy", 1.0),
        (2, "cnn", "final", 0, "dev", "loss", 0.0),
    ]
    assert_rows(run_reports.publish_runs(spark, updated_data, out, [1]), expected)


def test_roc_auc_shuffle_partitions_scale_with_log_size(
    spark, make_data, monkeypatch, capsys
):
    monkeypatch.setattr(run_logs, "LANE_ENTRIES", 10)
    monkeypatch.setattr(run_logs, "core_count", lambda spark: 1)
    positives = [i % 7 / 7 for i in range(40)]
    negatives = [i % 5 / 7 for i in range(45)]
    entries = score_log(*((1, s) for s in positives), *((0, s) for s in negatives))
    result_df = run_reports.roc_auc(spark, make_data(score_log=entries * 2))
    result_df.explain()
    assert re.findall(r"Exchange .*, (\d+)\), ", capsys.readouterr().out) == ["17"] * 3
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    assert_rows(result_df, [(1, "cnn", "dev", 40, 45, u_statistic / (40 * 45))])
