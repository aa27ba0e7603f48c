"""Expressions for cleaning and tokenizing message text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from turnwise.functions.columns import ColumnOrName, as_column

_OPEN_TAG = r"<[^>\n\r\u0085\u2028\u2029]*+"


def strip_markup(text: ColumnOrName) -> Column:
    """Remove markup tags: everything from ``<`` to the next ``>`` on the same line.

    Unclosed tags are also matched, but left unchanged. This keeps the runtime linear on pasted
    logs, where restarting the search at every ``<`` would be quadratic.
    """
    text = as_column(text)
    stripped = regexp_replace(text, f"{_OPEN_TAG}>|({_OPEN_TAG})", "$1")
    return when(text.contains("<"), stripped).otherwise(text)


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a code or name."""
    return lower(trim(name))


def phrase(text: ColumnOrName) -> Column:
    """Lowercase text, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(text), r"[ \t\n\r]+", " "))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, stripping markup and replacing numbers with ``0``.

    Null text yields an empty array.
    """
    plain = lower(strip_markup(coalesce(text, lit(""))))
    return regexp_extract_all(
        regexp_replace(plain, r"\d+", "0"), lit(r"[\p{L}\p{M}]+|0"), 0
    )
