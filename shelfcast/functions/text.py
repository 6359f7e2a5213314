"""String functions that handle all Unicode whitespace, including tabs and non-breaking spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"(?U)\S+"
# The lookbehind avoids rescanning long runs of internal whitespace from every character.
_OUTER_SPACE = r"(?U)^\s++|(?<!\s)\s++\z"


def nth_word(text: Column | str, index: int) -> Column:
    """Return the word at a zero-based index, or null if absent. Preserves case and punctuation."""
    return F.get(F.regexp_extract_all(text, F.lit(_WORD), 0), index)


def normalized(text: Column | str) -> Column:
    """Lowercase the text and strip leading and trailing whitespace."""
    return F.regexp_replace(F.lower(text), _OUTER_SPACE, "")


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
