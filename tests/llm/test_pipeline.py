"""Test the pipeline end to end on synthetic documents that each target a specific stage."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from newsieve.llm import language
from newsieve.sources.store import read_table, list_versions
from tests.llm.corpora import sort_rows, random_language_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, rows, data_dir):
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return docs, corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_all_stages_apply_and_clean_documents_are_unchanged(spark, tokenizer, tmp_path):
    rng = random.Random(1)
    clean = [
        (i, random_language_text(rng, lang, 120), lang)
        for i, lang in enumerate(["aa", "bb"] * 10)
    ]
    clean += [
        (20, random_language_text(rng, "aa", 40_000), None),
        (None, random_language_text(rng, "bb", 30), "bb"),
    ]
    unique_text = random_language_text(rng, "aa", 200)
    email_body = random_language_text(rng, "bb", 50)
    passage = " ".join(clean[0][1].split()[:60])
    unidentifiable = [(30, None, "aa"), (31, "", None), (32, "未知の文字", None)]
    duplicates = [clean[1], (33, clean[2][1], "aa"), (34, f"{clean[3][1]} nase", "bb")]
    dirty = [(35, f"{passage} {unique_text}", "aa"), (36, passage, "aa")]
    dirty += [(37, f"{email_body} a@b.example", "bb")]
    rows = [(*row, None, 0) for row in clean + unidentifiable + duplicates + dirty]
    docs, pieces = run(spark, rows, tmp_path)

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_outputs = [
        read_table(spark, f"{tmp_path}/out/{name}") for name in stage_names
    ]
    assert [table.dtypes for table in stage_outputs] == [docs.dtypes] * 4
    assert [table.count() - len(clean) for table in stage_outputs] == [6, 3, 2, 2]

    expected = [row[:2] for row in clean] + [
        (35, unique_text),
        (37, f"{email_body} [EMAIL]"),
    ]
    actual = stage_outputs[-1].select("doc_id", "text", "n_chars").collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, text, len(text)) for doc_id, text in expected
    )
    n_tokens = {
        doc_id: len(tokenizer.encode(text).ids) + 1 for doc_id, text in expected
    }
    assert dict(pieces.groupBy("doc_id").sum("length").collect()) == n_tokens

    sequence_rows = read_table(spark, f"{tmp_path}/out/sequences").collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    tokens = {doc_id: [] for doc_id, _ in expected}
    for piece in pieces.orderBy("start").collect():
        tokens[piece.doc_id].extend(
            sequences[piece.sequence_id][piece.offset :][: piece.length]
        )
    assert tokens == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in expected
    }


def test_language_filter_keeps_readable_documents_in_unlabeled_corpus(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        random_language_text(rng, "aa", 50),
        random_language_text(rng, "cc", 50),
        "12 ?!",
        None,
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, 0) for row in enumerate(texts)], SCHEMA
    )

    def get_retained_ids(docs, **options):
        rows = corpus_pipeline.keep_identified_languages(
            spark, docs, "", **options
        ).collect()
        return sorted(row.doc_id for row in rows)

    assert get_retained_ids(docs) == get_retained_ids(docs.drop("lang")) == [0, 1]
    labeled = [
        (i, random_language_text(rng, lang, 90), lang, None, 0)
        for i, lang in enumerate(["aa", "bb"] * 5)
    ]
    fitted = language.fit_language_model(
        spark.createDataFrame(labeled, SCHEMA), language.SgdConfig(steps=500)
    )
    fitted.save(spark, str(tmp_path))
    loaded = language.LanguageModel.load(spark, str(tmp_path))
    assert loaded.digest() == fitted.digest() and get_retained_ids(
        docs, model=loaded
    ) == [0]


def test_resumes_after_failure_and_recomputes_on_new_input(
    spark, tokenizer, tmp_path, monkeypatch
):
    calls = []

    def record_call(spark, docs, sf_dir):
        calls.append("noted")
        return docs

    def fails_once(spark, docs, sf_dir):
        calls.append("fails_once")
        return (
            docs.where("raise_error('power cut') IS NULL") if len(calls) == 2 else docs
        )

    stages = [
        ("first", record_call),
        ("second", fails_once),
        corpus_pipeline.STAGES[-1],
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(PySparkException, match="power cut"):
        run(spark, [(1, "one", None, None, 3)], tmp_path)
    for _ in range(2):
        assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 1
    assert calls == ["noted", "fails_once", "fails_once"]

    input_path = f"{tmp_path}/documents.parquet"
    spark.read.parquet(input_path).write.mode("append").parquet(input_path)
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == 2
    assert list(list_versions(spark, f"{tmp_path}/out/sequences")) == [1, 2]


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2], ids=["empty", "nulls"])
def test_each_stage_handles_empty_and_all_null_input(spark, tokenizer_dir, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    row_counts = [
        len(stage(spark, docs, "").collect()) for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == ([0, 1, 2, 2, 2] if rows else [0] * 5)
