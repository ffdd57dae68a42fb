"""Expressions for tokens, bags of tokens and literal string replacement."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder token value for a null source field.
MISSING_VALUE = "nan"


def make_token(family: str, value: Column) -> Column:
    """Build a `family:value` token, keeping the text of `value` verbatim."""
    return F.concat(
        F.lit(f"{family}:"), F.coalesce(value.cast("string"), F.lit(MISSING_VALUE))
    )


def token_family(token: Column) -> Column:
    """Return the prefix before a token's first colon."""
    return F.substring_index(token, ":", 1)


def tokens_to_text(tokens: Column) -> Column:
    """Sort an array of tokens and join them with spaces."""
    return F.array_join(F.sort_array(tokens), " ")


def replace_literals(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply (old, new) replacements in order, each in a single pass over all occurrences."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
