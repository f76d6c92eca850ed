"""Test the full-table jobs on sample data against SQL, brute force and held-out labels."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pytest

from newsieve.llm import jaccard, queries, queries_sql
from tests.llm import by_hand
from tests.support import assert_matches_sql, assert_rows, read_rows, collect_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def texts(data_dir):
    return [row[:2] for row in read_rows(data_dir, "documents")]


@pytest.mark.parametrize(
    "job, statement",
    [
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
        (queries.exact_neighbours, queries_sql.EXACT_NEIGHBOURS),
        (queries.archive_round_trip, queries_sql.ARCHIVED_PAGES),
        (queries.infilling_examples, queries_sql.INFILLING_EXAMPLES),
    ],
    ids=["passages", "neighbours", "archives", "infilling"],
)
def test_job_matches_reference_sql(spark, small, job, statement):
    assert_matches_sql(job(spark, small), statement, small)


def test_personal_data_report(spark, small):
    expected = []
    for doc_id, text in texts(small):
        spans = by_hand.find_base_spans(text)
        counts, serialized = Counter(span[0] for span in spans), ",".join(
            "%s:%d:%d" % s for s in spans
        )
        kind_counts = [counts[kind] for kind in ("email", "ip", "card", "phone")]
        expected.append((doc_id, *kind_counts, sha256(serialized), serialized))
    assert_rows(queries.personal_data_report(spark, small).drop("top_score"), expected)


def test_tokenization_and_packing_match_reference_tokenizer(spark, tiny, tokenizer):
    expected_tokens, expected_pieces = [], []
    for doc_id, text in texts(tiny):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected_tokens.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
        for start in range(0, len(ids) + 1, 1024):
            piece = np.array([*ids, 0], "<u4")[start : start + 1024]
            expected_pieces.append(
                (doc_id, start, len(piece), zlib.crc32(piece), len(ids) + 1)
            )
    assert_rows(queries.token_round_trip(spark, tiny), expected_tokens)
    packed = queries.packed_pieces(spark, tiny)
    assert_rows(packed.drop("sequence_id", "offset"), expected_pieces)
    assert (
        packed.selectExpr("sum(length) / count(DISTINCT sequence_id)").first()[0]
        > 0.98 * 1024
    )


def test_near_duplicate_groups(spark, tiny):
    expected = list(by_hand.similarity_join(texts(tiny)))
    assert_rows(
        queries.near_duplicate_groups(spark, tiny), [row[:3] for row in expected]
    )
    assert_rows(
        jaccard.similarity_join(queries.read(spark, tiny, "documents")), expected
    )


def test_approximate_neighbours_meet_recall_target(spark, medium):
    matrix = np.array([row[1] for row in sorted(read_rows(medium, "embeddings"))])
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (q, v) for q in range(0, len(matrix), 20) for v in np.argsort(-scores[q])[:20]
    }
    actual = collect_rows(queries.approximate_neighbours(spark, medium))
    assert len(actual) == len(ground_truth)
    assert len(ground_truth & {(q, v) for q, _, v, _ in actual}) >= 0.9 * len(
        ground_truth
    )
    assert all(
        score == pytest.approx(scores[q, v], rel=1e-12) for q, _, v, score in actual
    )


def test_language_accuracy_on_held_out_documents(spark, small):
    langs = {row[0]: row[2] for row in read_rows(small, "documents")}
    rows = queries.language_predictions(spark, small).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: assign_fold(i, 4) == 2 for i in langs
    }
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark, medium):
    rows = {row.doc_id: row for row in queries.toxicity_scores(spark, medium).collect()}
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0) for doc_id, row in rows.items()
    )
    held_out = [
        (toxic, rows[i])
        for i, _, toxic in read_rows(medium, "labels")
        if rows[i].held_out
    ]
    assert np.mean([row.predicted for toxic, row in held_out if toxic]) > 0.8
    assert np.mean([row.predicted for toxic, row in held_out if not toxic]) < 0.01


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.language_predictions])
def test_held_out_labels_do_not_leak_into_training(spark, tiny, tmp_path, job):
    select_exprs = {
        "labels": [
            "doc_id",
            "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) toxic",
        ],
        "documents": [
            "doc_id",
            "text",
            "if(crc32(string(doc_id)) % 4 = 2, 'xx', lang) lang",
        ],
    }
    for table, columns in select_exprs.items():
        relabeled = queries.read(spark, tiny, table).selectExpr(*columns)
        relabeled.write.parquet(f"{tmp_path}/{table}.parquet")
    assert_rows(job(spark, str(tmp_path)), collect_rows(job(spark, tiny)))


@pytest.mark.parametrize(
    "job, n_shuffles",
    [
        (queries.personal_data_report, 0),
        (queries.token_round_trip, 0),
        (queries.packed_pieces, 1),
    ],
)
def test_plan_has_one_python_udf_and_no_extra_shuffles(
    spark, tiny, capsys, job, n_shuffles
):
    job(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, n_shuffles)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
