"""Column expressions over article text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsieve.constants import CLS, CONTENT_LENGTH, PAD, SEP, SEQUENCE_LENGTH

# Two or more letters, numbers or underscores. Java's \w would match only ASCII.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def concat_title_and_text(
    title: Column | str = "title", text: Column | str = "text"
) -> Column:
    """Concatenate the title and body with a space; null if either is null."""
    return F.concat(title, F.lit(" "), text)


def tokenize(text: Column | str = "combined") -> Column:
    """Split the full text into lowercase word tokens, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def with_next_tokens(tokens: Column | str) -> Column:
    """Zip each token (`first`) with the next two (`second`, `third`), null-padded at the end."""
    length = F.size(tokens)
    return F.arrays_zip(
        F.slice(tokens, 1, length).alias("first"),
        F.slice(tokens, 2, length).alias("second"),
        F.slice(tokens, 3, length).alias("third"),
    )


def distinct_trigrams(tokens: Column | str) -> Column:
    """Return the distinct token trigrams as space-separated strings."""
    trigrams = F.slice(
        with_next_tokens(tokens), 1, F.greatest(F.size(tokens) - 2, F.lit(0))
    )
    joined = F.transform(
        trigrams, lambda t: F.concat_ws(" ", t.first, t.second, t.third)
    )
    return F.array_distinct(joined)


def padded_sequence(ids: Column | str) -> Column:
    """Truncate `ids` to fit, wrap them in [CLS] and [SEP], and pad to `SEQUENCE_LENGTH`."""
    content = F.slice(ids, 1, CONTENT_LENGTH)
    padding = F.array_repeat(F.lit(PAD), CONTENT_LENGTH)
    sequence = F.concat(F.array(F.lit(CLS)), content, F.array(F.lit(SEP)), padding)
    return F.slice(sequence, 1, SEQUENCE_LENGTH)


def attention_mask(ids: Column | str) -> Column:
    """Return the attention mask for :func:`padded_sequence` of `ids`: 0 for padding, else 1."""
    num_tokens = F.least(F.size(ids), F.lit(CONTENT_LENGTH)) + 2
    num_padding = SEQUENCE_LENGTH - num_tokens
    return F.concat(
        F.array_repeat(F.lit(1), num_tokens), F.array_repeat(F.lit(0), num_padding)
    )
