"""Score arithmetic on slates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_score(score: Column) -> Column:
    """Negative scores count as 0."""
    return F.greatest(score, F.lit(0.0))


def round_half_even(value: Column, digits: int = 2) -> Column:
    """Round the shortest decimal text of a double half to even.

    ``bround`` on a double rounds its shortest round-trip decimal form, so
    1.015 gives 1.02 and 2.665 gives 2.66.
    """
    return F.bround(value, digits)
