"""Text predicates and id-list splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character above U+0020: a value without one is blank, the same test as
# Java's String.trim().isEmpty(), which strips every code point up to U+0020.
_NON_BLANK_CHAR = r"[^\x00-\x20]"


def not_blank(col: Column) -> Column:
    """True when the text is non-null and holds a character above U+0020."""
    return F.coalesce(col.rlike(_NON_BLANK_CHAR), F.lit(False))


def is_blank(col: Column) -> Column:
    """True when the text is null or only characters up to U+0020."""
    return ~not_blank(col)


def listed_ids(col: Column) -> Column:
    """All non-empty tokens of a comma-joined list, also white space; null for a null list."""
    return F.filter(F.split(col, ",", -1), lambda t: t != F.lit(""))


def id_tokens(col: Column) -> Column:
    """Split a comma-joined id list into its tokens.

    Blank lists become null.  Otherwise empty tokens are dropped, repeats
    are kept and nothing is trimmed, so ``' 4'`` stays its own id and
    ``','`` gives an empty array.
    """
    return F.when(not_blank(col), listed_ids(col))
