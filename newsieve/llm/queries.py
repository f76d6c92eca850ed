"""Queries that run each operator on a full table in a data directory and summarize the result.

Texts and token ids are reported as digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsieve.llm import (
    bpe,
    fill_in_middle,
    jaccard,
    language,
    packing,
    periodic_runs,
    pii,
    prefix_forest,
    substrings,
    threshold_search,
    token_counts,
    toxicity,
    warc,
)
from newsieve.llm.pii_kinds import BASE_RECOGNIZERS
from newsieve.llm.token_counters import TokenizerFile
from newsieve.sources import files
from newsieve.sources.tables import table_path

QUERY_STRIDE = 20
TOKEN_LIMIT = 512


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest for the base kinds, plus all spans."""
    detected = pii.find_personal_data(read(spark, data_dir, "documents"))
    base_names = [recognizer.name for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return detected.select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in base_names
        ),
        F.sha2(format_spans(filter_spans(*base_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("top_score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a model trained with one of five folds held out."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read(spark, data_dir, "documents"), bpe.load_vocabulary()
    )
    return tokenized.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with one of four folds held out."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predicted = language.identify_languages(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using 5-word shingles and a Jaccard threshold of 0.75."""
    return jaccard.duplicate_groups(read(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; report each document's words removed and a digest of the rest."""
    deduplicated = substrings.remove_repeats(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _normalized_text_digest().alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 1,024-token sequences.

    Matches the output of `packing.pack`, but replaces the token ids with a checksum to avoid
    shuffling them.
    """
    docs = read(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(docs, bpe.load_vocabulary()).select(
        "doc_id",
        "doc_key",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return packing.assign_sequences(pieces, packing.compute_group_count(docs)).drop(
        "doc_key"
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 20 neighbours of every 20th vector, by integer inner product."""
    vectors = read(spark, data_dir, "embeddings")
    return threshold_search.exact_top_k(vectors, _select_query_vectors(vectors))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours of every 20th vector, by inner product."""
    vectors = read(spark, data_dir, "embeddings")
    return prefix_forest.nearest_neighbours(vectors, _select_query_vectors(vectors))


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's record metadata."""
    pages = read(spark, data_dir, "pages")
    archives = warc.write_archives(pages, files.resolve_output_dir(spark, out_dir))
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = warc.read_archives(archives)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and digests of its runs and collapsed text.

    Ties for the longest run are broken by earliest start, then by smallest period.
    """
    collapsed = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    sort_keys = F.transform(
        "runs", lambda run: F.struct(-run["length"], run.alias("run"))
    )
    lines = F.transform(
        "runs",
        lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]),
    )
    return collapsed.withColumn("longest", F.array_min(sort_keys)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        _normalized_text_digest().alias("collapsed_sha256"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of output and restored text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return fill_in_middle.restore_text(fill_in_middle.fill_in_middle(docs)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *(F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")),
    )


def token_lengths(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens.

    If `cache_dir` is omitted, a new cache is created in the shared directory.
    """
    docs = read(spark, data_dir, "documents")
    cache_dir = files.resolve_output_dir(spark, cache_dir)
    counts = token_counts.count_tokens(docs, TokenizerFile.load(), cache_dir)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cache_hit")


def _normalized_text_digest() -> Column:
    text = F.coalesce("text", F.lit(""))
    return F.sha2(
        F.trim(F.regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")), 256
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _select_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
