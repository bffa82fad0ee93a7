"""Parse RFC 4180 CSV text into arrays of records and fields.

Spark's CSV source assumes one column order for all files in a scan and exposes neither record
numbers nor field counts. Uploads need per-file column order, record numbers and field counts, so
they are parsed with column expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive so that Java's regex engine matches long fields without recursion.
_QUOTED = r'"(?:[^"]++|"")*+"'
# An opening quote must start a field and have a closing quote; otherwise it is a literal character.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_CLOSED_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'


def strip_byte_order_mark(text: Column) -> Column:
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split text into lines, ignoring quoting and keeping empty lines."""
    return split(text, r"\r?\n")


def split_records(text: Column) -> Column:
    """Split text into records without line endings, skipping empty lines outside quotes."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def has_balanced_quotes(record: Column) -> Column:
    """Check whether every quoted field has a closing quote."""
    return record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    plain_fields = split(record, ",")
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        plain_fields
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = substr(field, lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
