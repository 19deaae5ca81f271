"""Column expressions that type the page fields: dates, height, bail, weight."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custodia.schemas import MONEY

# Month/day/four-digit year, zero padding optional.
DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"

# The bail cell's no-bond sentinel, matched exactly.
NO_BOND = "*NO BOND*"

# A finite decimal number once thousands separators are removed.
NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def parse_date(col: Column) -> Column:
    """A real calendar date written M/D/YYYY, else NULL."""
    return F.when(col.rlike(DATE_SHAPE), F.try_to_date(col, DATE_FORMAT))


def decode_height(col: Column) -> Column:
    """Packed height: character 1 is feet, characters 2-3 inches; else NULL."""
    feet = F.substring(col, 1, 1)
    inches = F.substring(col, 2, 2)
    ok = feet.rlike(r"^[0-9]\z") & inches.rlike(r"^[0-9]+\z")
    return F.when(ok, feet.cast("int") * 12 + inches.cast("int"))


def bail_status(col: Column) -> Column:
    return F.when(col == F.lit(NO_BOND), F.lit(NO_BOND))


def bail_amount(col: Column) -> Column:
    """Amount in cents precision, thousands separators removed; NULL when unreadable."""
    plain = F.regexp_replace(col, ",", "")
    return F.when(
        (col != F.lit(NO_BOND)) & plain.rlike(NUMBER_SHAPE),
        plain.try_cast(MONEY),
    )


def bail_ok(col: Column) -> Column:
    return F.coalesce(bail_status(col).isNotNull() | bail_amount(col).isNotNull(), F.lit(False))


def parse_weight(col: Column) -> Column:
    """A signed decimal integer that fits in 32 bits, else NULL."""
    return F.when(col.rlike(INTEGER_SHAPE), col.try_cast("int"))
