"""End-to-end CLI tests, from importing raw class exports to evaluating a model."""

import pytest

from newsieve import cli
from newsieve.sources.store import read_table
from tests.support import assert_rows


def run(spark, command):
    return cli.run(spark, cli.build_parser().parse_args(command.split()))


def test_import_train_and_evaluate(spark, tmp_path):
    # Synthetic articles.
    (tmp_path / "genuine.csv").write_text(
        "title,text\n" + "Budget,the minister said\n" * 12
    )
    (tmp_path / "fake.csv").write_text(
        "title,text\n" + "Shock,you will not believe\n" * 12
    )
    input_args = f"--input {tmp_path}/tables --sizes 6,2,2"

    run(spark, f"import_export_files --input {tmp_path} --output {tmp_path}/tables")
    run(spark, f"train_logistic {input_args} --output {tmp_path}/run --epochs 2")
    eval_args = f"--model {tmp_path}/run/model --output {tmp_path}/eval"
    report_df = run(spark, f"evaluate_logistic {input_args} {eval_args}").select(
        "split", "n", "accuracy"
    )
    assert_rows(report_df, [("train", 12, 1.0), ("dev", 4, 1.0), ("test", 4, 1.0)])

    reserved_tokens = [
        "[PAD]",
        *(f"[spare{i}]" for i in range(1, 100)),
        "[UNK]",
        "[CLS]",
        "[SEP]",
    ]
    (tmp_path / "vocab.txt").write_text(
        "\n".join([*reserved_tokens, "mini", "##ster"]) + "\n"
    )
    words_df = run(
        spark,
        f"subword_segments --input {tmp_path}/tables --pieces {tmp_path}/vocab.txt",
    )
    assert_rows(words_df.where("word = 'minister'"), [("minister", 12, [103, 104])])

    run(spark, f"split_counts {input_args} --output {tmp_path}/eval")
    assert read_table(spark, f"{tmp_path}/eval/split_counts").count() == 8


def test_job_that_writes_requires_output_argument(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["train_cnn", "--input", "tables"])
    assert "--output" in capsys.readouterr().err
