"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first || ' ' || last`` as stored: NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def letter_key(value: str | Column) -> Column:
    """Lookup key of a text: surrounding spaces removed, and each character
    lower-cased on its own, so that its place in a word does not matter."""
    return F.array_join(F.transform(F.split(F.trim(_col(value)), ""), lambda c: F.lower(c)), "")


def email_key(email: str | Column = "email") -> Column:
    """Lookup key of an email."""
    return letter_key(email)


def text_or_empty(c: str | Column) -> Column:
    """A value as text, the empty string when NULL (FORMAT-style)."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def starts_with_ignore_case(c: str | Column, prefix: str) -> Column:
    """``c ILIKE 'prefix%'`` without trimming; NULL text gives NULL."""
    return F.lower(F.substring(_col(c), 1, len(prefix))) == F.lit(prefix.lower())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
