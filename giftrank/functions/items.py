"""Column expressions for the packed item lists of spend events.

An item list is one string of tab-separated tokens ``name*quantity``; a bare
``name`` means one unit. All of this stays in built-in expressions so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_SEP = "\t"
QTY_SEP = "*"
# A quantity field is an optionally signed run of decimal digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def item_tokens(item_list: Column) -> Column:
    """Array of tokens; NULL reads as '' (one empty token), trailing tabs keep
    their empty last token."""
    return F.split(F.coalesce(item_list, F.lit("")), TOKEN_SEP, -1)


def token_name(token: Column) -> Column:
    """Text before the first '*', or the whole token."""
    return F.substring_index(token, QTY_SEP, 1)


def token_quantity(token: Column) -> Column:
    """1 without '*', else the second '*'-separated field as a whole number.

    NULL marks a token whose field is not a whole number (``card*x``,
    ``card*``) or does not fit 64 bits.
    """
    field = F.split_part(token, F.lit(QTY_SEP), F.lit(2))
    parsed = F.when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))
    return F.when(~token.contains(QTY_SEP), F.lit(1).cast("bigint")).otherwise(parsed)


def item_key(reason: Column, name: Column) -> Column:
    """``reason`` alone for an empty name, else ``reason_name``.

    A NULL reason gives NULL (``concat`` propagates it), so such tokens drop
    out instead of turning into a bare name.
    """
    return F.when(name == "", reason).otherwise(F.concat(reason, F.lit("_"), name))


def rolled_up(item: Column, category: Column, marker: str) -> Column:
    """Apparel keys become their catalog category; other keys stay.

    An apparel key whose catalog line has no category becomes NULL.
    """
    return F.when(item.contains(marker), category).otherwise(item)
