"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

from pyspark.sql import functions as F

# Names that operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row block bucket order_id text_key cuts copy n_words n_removed n_shingles component "
    "score label ids spans group start length offset rejected digest vector shard rank "
    "doc_key shared_id n_copies first_copy count"
).split()

# Three synthetic languages. The first two share some words.
SYLLABLES = {
    "aa": "ka lo mi tu na se",
    "bb": "schö ber un ach na se",
    "cc": "ра но ми ту",
}


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        n_partitions
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]}
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(rng: random.Random, n_words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def random_language_text(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    tokens = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randrange(2)] = [
            f"e{rng.randrange(30)}"
        ] * rng.randrange(2)
    return " ".join(tokens)


def sort_rows(rows):
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
