"""Interaction totals, and other sums over events, kept current without rewriting them.

Each update adds a small table with the totals of the landing days that are
new, named by its first and last day. Readers sum the tables, so days may come
in any order and a repeated day adds nothing. Once there are many tables,
those of adjoining days are summed into one, which readers then take in place
of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank.operators.interactions import interaction_totals
from giftrank.session import date_lit
from giftrank.sources.versioned import VersionedTable

SCHEMA = "account_id bigint, item string, quantity bigint"
FOLD_TABLES = 30  # summed into fewer once there are more
DAY = dt.timedelta(days=1)

Span = tuple[dt.date, dt.date]


def outermost(spans: list[Span]) -> list[Span]:
    """Spans of days that lie in no other one, in order."""
    found: list[Span] = []
    for first, last in sorted(set(spans), key=lambda s: (s[0], -s[1].toordinal())):
        if not found or last > found[-1][1]:
            found.append((first, last))
    return found


def missing(spans: list[Span], first: dt.date, last: dt.date) -> list[Span]:
    """Spans from ``first`` to ``last`` that ``spans``, in order, leave open."""
    found = []
    for start, end in spans:
        if start > last:
            break
        if start > first:
            found.append((first, start - DAY))
        first = max(first, end + DAY)
    return [*found, (first, last)] if first <= last else found


def adjoining(spans: list[Span]) -> Iterator[list[Span]]:
    """Groups of spans that follow each other without a gap."""
    group: list[Span] = []
    for span in spans:
        if group and span[0] != group[-1][1] + DAY:
            yield group
            group = []
        group.append(span)
    if group:
        yield group


def landed_between(events: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Events that landed (``ingested_at``) from ``first`` to ``last``, whenever they happened."""
    start, end = (date_lit(day).cast("timestamp_ntz") for day in (first, last + DAY))
    return events.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))


class LandedTotals:
    """Stored totals of events since one day, by landing day: those of free
    spends, unless ``schema`` and ``combine``, which sums rows of several
    tables, say otherwise."""

    def __init__(self, table: VersionedTable, since: dt.date, fold_tables: int = FOLD_TABLES, schema: str = SCHEMA,
                 combine: Callable[[DataFrame], DataFrame] = interaction_totals) -> None:
        self.table, self.since, self.fold_tables, self.schema, self.combine = table, since, fold_tables, schema, combine

    def _name(self, span: Span) -> str:
        return "_".join(day.strftime("%Y%m%d") for day in (self.since, *span))

    def spans(self) -> list[Span]:
        """The landing days that the stored tables cover."""
        days = [[dt.datetime.strptime(part, "%Y%m%d").date() for part in name.split("_")] for name in self.table.versions()]
        return outermost([(first, last) for since, first, last in days if since == self.since])

    def add(self, first: dt.date, last: dt.date, totals: Callable[[dt.date, dt.date], DataFrame]) -> None:
        """Store ``totals(first, last)`` of every span of days that is new."""
        for span in missing(self.spans(), first, last):
            self.table.write(totals(*span), self._name(span))
        if len(spans := self.spans()) > self.fold_tables:
            for group in adjoining(spans):
                if len(group) > 1:
                    self.table.write(self._sum(group), self._name((group[0][0], group[-1][1])))

    def _sum(self, spans: list[Span]) -> DataFrame:
        return self.combine(self.table.read_all([self._name(span) for span in spans], self.schema))

    def read(self) -> DataFrame:
        """Totals over all stored days."""
        return self._sum(self.spans())
