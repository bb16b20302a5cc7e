"""How text filters interact: what each removes, in every order.

Five filters are judged once per document. How many documents fail exactly
which of them is all that is needed to tell, for any order, what a filter
removes, finds removed already, or alone would catch.

| Filter | A document fails if |
| --- | --- |
| A | it has fewer than ``MIN_WORDS`` words |
| B | its distinct words are under ``MIN_DISTINCT`` percent of its words |
| C | over ``MAX_CAPITALS`` percent of its characters are capitals A to Z |
| D | it holds one of the characters ``SYMBOLS`` |
| E | a document with a smaller id has the same text |
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftrank.llm.matrix import document_terms, row_sums

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT = 65
MAX_CAPITALS = 5
SYMBOLS = "#$%&*|"

BIT = {name: 1 << n for n, name in enumerate(FILTERS)}


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Per document ``id``, ``part``, the bits of the filters A to D that it fails
    as ``failed``, and ``digest``, which equal texts share."""
    text = F.coalesce(text_col, F.lit(""))
    marks = docs.select(
        text.alias("text"), F.col(id_col).cast("bigint").alias("id"), F.coalesce(part_col, F.lit("")).alias("part"), F.sha2(text, 256).alias("digest"),
        (F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS * F.length(text), BIT["C"]).otherwise(0)
         + F.when(text.rlike(f"[{SYMBOLS}]"), BIT["D"]).otherwise(0)).alias("marks"),
    )
    few = F.when(F.col("n_words") < MIN_WORDS, BIT["A"]).otherwise(0)
    repeated = F.when(100 * F.col("n_distinct") < MIN_DISTINCT * F.col("n_words"), BIT["B"]).otherwise(0)
    return row_sums(document_terms(marks)[0]).select("id", "part", "digest", (F.col("marks") + few + repeated).alias("failed"))


def failure_patterns(rows: DataFrame) -> DataFrame:
    """Documents per ``part`` and set of failed filters, E included: ``n``, and
    how many of them are ``good`` and ``toxic``.

    Copies are counted per text and kind before they meet, so a text with any
    number of copies is a few rows. Rows that share the smallest id of a text
    all pass E, as do rows without an id."""
    kind = ["digest", "part", "failed", "good", "toxic"]
    counts = rows.groupBy("id", *kind).agg(F.count("*").alias("n")).groupBy(*kind).agg(
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("nameless"), F.sum("n").alias("n"),
    )
    smallest = counts.groupBy("digest").agg(F.min("first.id").alias("smallest"))
    passing = F.col("nameless") + F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = counts.join(smallest, "digest").select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("failed"), passing.alias("n")), F.struct((F.col("failed") + BIT["E"]).alias("failed"), (F.col("n") - passing).alias("n")),
    )).alias("x"))
    return split.groupBy("part", F.col("x.failed").alias("failed")).agg(
        F.sum("x.n").alias("n"), F.sum(F.col("x.n") * F.col("good")).alias("good"), F.sum(F.col("x.n") * F.col("toxic")).alias("toxic")
    )


def removals(patterns: DataFrame) -> DataFrame:
    """Counts for each part, order of the filters and step, see ``audit``."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    bits = [BIT[name] for order in orders for name in order]
    before = [sum(BIT[x] for x in order[:n]) for order in orders for n in range(len(FILTERS))]
    steps = patterns.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("all")).select(
        "part", "all", F.explode(F.sequence(F.lit(0), F.lit(len(bits) - 1))).alias("at")
    ).select(
        "part", "all", F.get(F.lit(orders), (F.col("at") / len(FILTERS)).cast("int")).alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"), F.get(F.lit(bits), F.col("at")).alias("bit"), F.get(F.lit(before), F.col("at")).alias("before"),
    )
    fails = lambda x: x["failed"].bitwiseAND(F.col("bit")) != 0
    gone = lambda x: x["failed"].bitwiseAND(F.col("before")) != 0

    def total(which, value=lambda x: x["n"]) -> Column:
        return F.aggregate(F.filter("all", which), F.lit(0).cast("bigint"), lambda s, x: s + value(x))

    removed = lambda x: fails(x) & ~gone(x)
    # Among the filters that a document fails, each comes first in an equal share of the orders.
    share = lambda x: (x["n"] * len(orders) / F.bit_count(x["failed"])).cast("bigint")
    return steps.select(
        "part", "filter_order", "step", total(lambda x: ~fails(x) & ~gone(x)).alias("kept"), total(removed).alias("removed"),
        total(lambda x: fails(x) & gone(x)).alias("redundant"), total(lambda x: x["failed"] == F.col("bit")).alias("unique_fails"),
        total(removed, lambda x: x["good"]).alias("good_lost"), total(removed, lambda x: x["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What every filter does at every place of every order, per ``part_col``.

    ``filter_order`` is applied from left to right; of the filter at ``step``:
    documents left after it (``kept``), ``removed`` by it, failing it but
    removed before (``redundant``), failing no other (``unique_fails``), and how
    many of the removed ones ``labels`` call good (quality 1) or toxic.
    ``shapley`` is what the filter removes in all orders together.

    A null text counts as empty, a null part as an empty string. Labels
    repeated for an id count if any row says so; ids without labels are neither
    good nor toxic. No documents give no rows.
    """
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    rows = failed_filters(docs, id_col, text_col, part_col).join(known, "id", "left").fillna(0, ["good", "toxic"])
    return removals(failure_patterns(rows))
