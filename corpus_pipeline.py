"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the output of the previous stage, and the data directory. All but the
last preserve their input columns and recompute ``n_chars`` when the text changes; input columns
are never lost to name collisions with an operator's columns. Texts are never truncated, and empty
input produces empty output.
"""

from __future__ import annotations

import argparse
import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.llm import bpe, jaccard, language, packing, pii, queries, substrings
from newsieve.llm.language import LanguageModel
from newsieve.session import (
    EAGER_SHUFFLE_CLEANUP_CONF,
    build_session,
    unless_configured,
)
from newsieve.sources import files
from newsieve.sources.runs import Run
from newsieve.sources.tables import table_path


def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Drop documents rejected by `model`, which defaults to one fitted on the ``lang`` labels.

    Null texts and texts without letters are always dropped. With no model and no labels, all other
    rows are kept. The filter depends only on the text, so other nulls and duplicates don't matter.
    """
    docs_with_lang = (
        docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None))
    )
    return language.drop_rejected(
        docs, model or language.fit_language_model(docs_with_lang)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, identical rows are reduced to one, and texts without words are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 20 or more words, and drop documents left empty.

    Texts that were already null or empty are kept, null ids sort last, and duplicate rows get the
    same edits.
    """
    return _recompute_n_chars(substrings.without_repeats(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. All rows are kept, and null texts remain null."""
    return _recompute_n_chars(pii.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their segments into sequences of 1,024 tokens.

    Each row is a separate document regardless of its id, and null text is treated as empty. Each
    segment includes its token ``ids`` and their checksum.
    """
    segments = packing.pack(docs, bpe.load_vocabulary())
    return segments.withColumn("ids_crc32", F.crc32("ids")).drop("doc_key")


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments.

    Each stage's output is written to a table named after the stage, and the padded, training-ready
    token sequences to ``sequences``. A rerun with the same output directory skips completed stages,
    unless the documents, the tokenizer or the language `model` have changed.
    """
    fingerprints = {
        "documents": files.fingerprint(spark, table_path(sf_dir, "documents")),
        "tokenizer": hashlib.sha256(
            bpe.resolve_tokenizer_path().read_bytes()
        ).hexdigest(),
        "languages": model.digest() if model else "learned",
    }
    pipeline_run = Run.open(
        spark, files.resolve_output_dir(spark, out_dir), fingerprints
    )
    docs = queries.read(spark, sf_dir, "documents")
    with unless_configured(spark, EAGER_SHUFFLE_CLEANUP_CONF):
        for name, stage in STAGES:
            options = {"model": model} if stage is keep_identified_languages else {}
            docs = pipeline_run.stage(
                name, partial(stage, spark, docs, sf_dir, **options)
            )
        pipeline_run.stage("sequences", partial(packing.sequences, docs))
    return docs


def main() -> None:
    """Run the pipeline from the command line and show the first packed segments."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument(
        "out", help="folder for the stages' tables; a stopped run goes on there"
    )
    parser.add_argument("--languages", help="folder of a saved language model")
    args, spark = parser.parse_args(), build_session()
    model = args.languages and LanguageModel.load(spark, args.languages)
    run(spark, args.data, args.out, model).drop("ids").show()


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
