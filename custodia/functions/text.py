"""Column expressions for page text: trimming, multi-line splitting, charges.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode whitespace, as Python's str.strip() sees it:
# Java's Unicode White_Space class plus the separators U+001C to U+001F.
EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Multi-line cells break on CR, LF, TAB and NO-BREAK SPACE, never on commas.
LINE_BREAKS = r"[\r\n\t\u00a0]"

# Each piece loses commas and spaces at both ends.
PIECE_EDGES = ", "


def clean_text(col: Column) -> Column:
    """Strip Unicode whitespace from both ends; NULL stays NULL, blank becomes ''."""
    return F.regexp_replace(col, EDGE_WHITESPACE, "")


def split_lines(col: Column) -> Column:
    """Ordered, de-duplicated, non-empty pieces of a multi-line cell."""
    pieces = F.transform(F.split(col, LINE_BREAKS), lambda p: F.btrim(p, F.lit(PIECE_EDGES)))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def flatten_lines(tokens: Column) -> Column:
    """Join tokens with one space; no tokens gives ''."""
    return F.coalesce(F.array_join(tokens, " "), F.lit(""))


def statute(tokens: Column) -> Column:
    """First charge token, NULL when there is none."""
    return F.get(tokens, 0)


def description(tokens: Column) -> Column:
    """Second charge token, NULL when the page had a lone token."""
    return F.get(tokens, 1)
