"""Parsing of ``::``-delimited lines into fields, as column expressions.

A line is read as: one trailing carriage return dropped, split on ``::``,
trailing empty fields dropped, extra fields ignored. Fields stay verbatim
text (ids are never trimmed or re-cased here).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"

# A finite decimal number: optional sign, digits with an optional fraction,
# or a bare fraction. No exponent, no spaces, no NaN or Infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A whole number of epoch seconds.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"
# Largest epoch second that fits a timestamp, which counts microseconds in 64 bits.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def strip_trailing_cr(line: Column) -> Column:
    """Drop exactly one carriage return at the very end of the line."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """All ``::``-separated pieces of a line (trailing empties kept)."""
    return F.split(strip_trailing_cr(line), FIELD_SEPARATOR, -1)


def trailing_colons(text: Column) -> Column:
    """Length of the run of ``:`` that ends the text."""
    return F.length(text) - F.length(F.rtrim(text, F.lit(":")))


def field_count_of(n_pieces: Column, text_length: Column, colons: Column) -> Column:
    """Number of fields once trailing empty fields are dropped.

    Splitting runs left to right, so a text ending in a run of ``colons``
    colons ends in ``colons // 2`` separators and, when the run is odd, a
    final ``:`` field. Trailing empty fields therefore exist only when the
    run is even, and there are ``colons / 2`` of them -- unless the text
    holds nothing else, in which case every field is empty. ``n_pieces`` is
    the size of the full split (trailing empties kept).
    """
    return (F.when(text_length == 0, F.lit(0))
            .when(colons % 2 == 1, n_pieces)
            .when(colons == text_length, F.lit(0))
            .otherwise(n_pieces - F.floor(colons / 2))).cast("int")


def field_count(line: Column) -> Column:
    """Number of fields of a raw line once trailing empty fields are dropped."""
    text = strip_trailing_cr(line)
    return field_count_of(F.size(F.split(text, FIELD_SEPARATOR, -1)), F.length(text), trailing_colons(text))


def field(fields: Column, position: int) -> Column:
    """The field at 1-based ``position`` (null past the end)."""
    return F.get(fields, position - 1)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_value(text: Column) -> Column:
    """The double value of a decimal number, else null; also null where it is too large for a double."""
    value = text.try_cast("double")
    return F.when(is_decimal(text) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_value(text: Column) -> Column:
    """The value of a whole number (optional sign, digits only), else null."""
    return F.when(F.coalesce(text.rlike(WHOLE_PATTERN), F.lit(False)), text.try_cast("bigint"))


def seconds_ts(secs: Column) -> Column:
    """A UTC timestamp from epoch seconds, null beyond what a timestamp can hold."""
    return F.when(secs.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(secs))


def epoch_seconds_ts(text: Column) -> Column:
    """A UTC timestamp from whole epoch seconds, else null."""
    return seconds_ts(whole_value(text))


def trim_control(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (spaces, tabs, controls)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
