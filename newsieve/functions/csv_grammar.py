"""The grammar used to parse all CSV input, regardless of file size or read path.

A quote opens a quoted section only at the start of a field. Inside quotes, commas and line breaks
are literal and a doubled quote is an escaped quote. Any other quote is literal, as is any text
after a closing quote. A record ends at an LF or CRLF outside quotes.

Spark's built-in CSV parser can't account for every record: it doesn't distinguish too few fields
from too many, infers a single line ending per file, and `from_csv` treats U+FFFF as end of record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, as in pandas.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Parser states and the shortest prefix that reaches each. The state is the only context needed to
# resume parsing: the next quote is an opening quote, a literal or a closing quote, respectively.
FIELD_START, UNQUOTED, QUOTED = range(3)
STATE_PREFIXES = ("", "x", '"')

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTES = r'(?:"[^"]*+")*+'
_FIELD = rf'{_QUOTES}(?!")[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_AFTER_LINE_FEED = rf"(?s)\n({_RECORD}(?=\n)|.*+)"
_LAST_FIELD_START = rf"\A(?:{_FIELD}[,\n])*+{_QUOTES}"


def split_records(text: Column) -> Column:
    """Split text into records on unquoted line feeds. The last is the unterminated remainder."""
    return F.regexp_extract_all(F.concat(F.lit("\n"), text), F.lit(_AFTER_LINE_FEED), 1)


def count_record_ends(text: Column) -> Column:
    """Count the line feeds outside quotes."""
    return F.size(split_records(text)) - 1


def parser_state_after(text: Column) -> Column:
    """Return the parser state after consuming `text`."""
    next_char = F.regexp_extract(text, rf"(?s){_LAST_FIELD_START}(.?)", 1)
    return (
        F.when(next_char == "", FIELD_START)
        .when(next_char == '"', QUOTED)
        .otherwise(UNQUOTED)
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a record ends inside quotes, which is only possible at the end of a file."""
    return record.rlike(f'{_LAST_FIELD_START}"')


def strip_carriage_return(record: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values. The record must not have an unclosed quote."""

    def unquote(field: Column) -> Column:
        quoted_length = F.length(F.regexp_extract(field, _QUOTES, 0))
        unescaped = F.replace(
            F.substring(field, 2, quoted_length - 2), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.substr(field, quoted_length + 1))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD})"), 1
    )
    return F.transform(fields, unquote)


def unless_missing(value: Column) -> Column:
    """Return the field value, or null if it is one of `NULL_VALUES`."""
    return F.when(~value.isin(*NULL_VALUES), value)
