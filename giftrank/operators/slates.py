"""Scoring the audience and turning scores into three-item slates.

What an account has bought is joined to it first. Then its scores of a block of
items are one matrix product with those of other accounts, and only the best
unseen items leave the task. The category rules, the first three, the random
fillers and the labels are array expressions on one row per account, without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftrank import config
from giftrank.functions.hashing import seeded_hash
from giftrank.functions.scores import clip_score
from giftrank.session import ship_package

BLOCK_ITEMS = 1 << 16  # most items that are broadcast together
BLOCK_SCORES = 1 << 18  # scores that a task holds at a time, each with its item as text


def audience_ids(audience: DataFrame) -> DataFrame:
    """Distinct non-NULL account ids of an audience."""
    return audience.where(F.col("account_id").isNotNull()).select("account_id").distinct()


def known_accounts(ids: DataFrame, account_factors: DataFrame) -> DataFrame:
    """Audience accounts present in the model, with their factors and bias."""
    return ids.join(account_factors.select("account_id", "factors", "bias"), "account_id", "inner")


def with_item_categories(item_factors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each item's catalog category. Items missing from the catalog
    (rolled-up apparel) are categories already."""
    listed = catalog.select("item", F.struct("category").alias("line"))
    category = F.when(F.col("line").isNull(), F.col("item")).otherwise(F.col("line.category"))
    return item_factors.join(listed, "item", "left").withColumn("category", category).drop("line")


def seen_items(weights: DataFrame, ids: DataFrame) -> DataFrame:
    """Per audience account, the items it holds a non-zero scaled weight for.

    Bounded by the item count per account; ``collect_set`` aggregates
    partially before the shuffle.
    """
    return (
        weights.join(ids, "account_id", "left_semi")
        .groupBy("account_id")
        .agg(F.collect_set("item").alias("seen"))
    )


def _best(batch: pa.RecordBatch, items: pa.Table, n: int | None) -> pa.RecordBatch:
    """Per account, its ``n`` best items of a block that it hasn't seen."""
    block = [np.stack(items["factors"].to_numpy()), items["bias"].to_numpy()]
    factors = batch["factors"].flatten().to_numpy().reshape(batch.num_rows, -1)
    scores = factors @ block[0].T + batch["bias"].to_numpy()[:, None] + block[1]
    seen = batch["seen"]
    at = pc.index_in(seen.flatten(), value_set=items["item"].combine_chunks())
    rows = np.repeat(np.arange(batch.num_rows), np.diff(seen.offsets.to_numpy()))
    known = at.is_valid().to_numpy(zero_copy_only=False)
    open_ = np.ones(scores.shape, bool)
    open_[rows[known], at.drop_null().to_numpy()] = False
    order = np.argsort(np.where(open_, -scores, np.inf), axis=1, kind="stable")  # items come sorted
    sizes = open_.sum(1) if n is None else np.minimum(open_.sum(1), n)
    taken = order[np.arange(order.shape[1]) < sizes[:, None]]
    columns = {"item": items["item"].take(taken), "score": pa.array(scores[np.repeat(np.arange(len(sizes)), sizes), taken])}
    columns |= {c: items[c].take(taken) for c in items.column_names if c not in ("item", "factors", "bias")}
    found = pa.StructArray.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns.values()], list(columns))
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pa.RecordBatch.from_arrays([batch["account_id"], pa.ListArray.from_arrays(offsets, found)], ["account_id", "best"])


def score_runs(batches: Iterable[pa.RecordBatch], n_items: int) -> Iterator[pa.RecordBatch]:
    """The same accounts in runs of which a task can hold the scores of so many items."""
    rows = max(1, BLOCK_SCORES // max(1, n_items))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ranked_items(accounts: DataFrame, item_factors: DataFrame, n: int | None = None, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """One row per account with ``candidates``: its ``n`` best items, all by
    default, less those in ``seen``, by score descending, ties by item, each with
    its 1-based ``rank`` and what else ``item_factors`` tells of it.

    ``accounts`` has ``account_id, factors, bias, seen``. The model's items are
    as many as a hand-kept catalog has; if they don't fit one broadcast, each
    block of them meets the accounts by itself and hands on ``n`` items.
    """
    ship_package(accounts.sparkSession)
    items = item_factors.orderBy("item").toArrow()
    extra = [f for f in item_factors.schema if f.name not in ("item", "factors", "bias")]
    fields = ", ".join(["item string", "score double", *(f"{f.name} {f.dataType.simpleString()}" for f in extra)])
    seen = F.coalesce("seen", F.array().cast("array<string>")).alias("seen")
    accounts = accounts.select("account_id", "factors", "bias", seen)

    def against(block: pa.Table) -> DataFrame:
        shared = accounts.sparkSession.sparkContext.broadcast(block)

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in score_runs(batches, len(shared.value)):
                yield _best(run, shared.value, n)

        return accounts.mapInArrow(best, f"account_id bigint, best array<struct<{fields}>>")

    names = ["item", "score", *(f.name for f in extra)]
    found = [against(items.slice(start, block_items)) for start in range(0, len(items), block_items)]
    if not found:
        return accounts.select("account_id", F.array().cast(f"array<struct<rank int, {fields}>>").alias("candidates"))
    best = found[0]
    if len(found) > 1:
        for other in found[1:]:
            best = best.unionAll(other)
        keyed = F.transform(F.flatten(F.collect_list("best")), lambda s: F.struct((-s["score"]).alias("k"), *(s[c].alias(c) for c in names)))
        merged = F.transform(F.array_sort(keyed), lambda s: F.struct(*(s[c].alias(c) for c in names)))
        best = best.groupBy("account_id").agg((merged if n is None else F.slice(merged, 1, n)).alias("best"))
    return best.select("account_id", F.transform("best", lambda s, i: F.struct((i + 1).alias("rank"), *(s[c].alias(c) for c in names))).alias("candidates"))


def with_allowed(df: DataFrame, marker: str = config.EXCLUDE_MARKER) -> DataFrame:
    """Drop candidates whose category holds ``marker`` or is NULL, for which no
    gift could be named. Ranks are kept, so the top-n cut happened before this
    filter."""
    return df.withColumn(
        "allowed", F.filter(F.col("candidates"), lambda c: ~c["category"].contains(marker))
    )


def with_top_slate(df: DataFrame, k: int = config.SLATE_SIZE) -> DataFrame:
    """Add ``top``: the first ``k`` allowed candidates as (slot, item, category, score)."""
    return df.withColumn(
        "top",
        F.transform(
            F.slice(F.col("allowed"), 1, k),
            lambda c, i: F.struct(
                (i + 1).alias("slot"), c["item"].alias("item"), c["category"].alias("category"), c["score"].alias("score")
            ),
        ),
    )


def with_backfill(df: DataFrame, allowed_categories: Column, k: int = config.SLATE_SIZE,
                  seed: int = config.SEED, filler_item: str = config.FILLER_ITEM) -> DataFrame:
    """Add ``slate``: ``top`` padded to ``k`` slots with distinct allowed
    categories drawn by a seeded hash of (account, category), score 0.

    Accounts with an empty ``top`` get no slate (NULL).
    """
    df = df.withColumn("_pool", allowed_categories)
    drawn = F.transform(
        F.array_sort(F.transform(F.col("_pool"), lambda c: F.struct(seeded_hash(seed, F.col("account_id"), c).alias("h"), c.alias("c")))),
        lambda x: x["c"],
    )
    n_top = F.size(F.col("top"))
    fillers = F.transform(
        F.slice(drawn, 1, F.greatest(F.lit(k) - n_top, F.lit(0))),
        lambda c, i: F.struct(
            (n_top + i + 1).alias("slot"), F.lit(filler_item).alias("item"), c.alias("category"), F.lit(0.0).alias("score")
        ),
    )
    slate = F.when(n_top > 0, F.concat(F.col("top"), fillers))
    return df.withColumn("slate", slate).drop("_pool")


def with_mean(df: DataFrame, k: int = config.SLATE_SIZE) -> DataFrame:
    """Add ``mean``: average over the ``k`` slots of the score raised to 0."""
    total = F.aggregate(F.col("slate"), F.lit(0.0), lambda acc, s: acc + clip_score(s["score"]))
    return df.withColumn("mean", total / F.lit(float(k)))


def occurrence_labels(categories: Column) -> Column:
    """Number repeated categories so each slot names one gift label.

    Each slot's label is its category plus its occurrence number. Labels of
    non-final occurrences come first (by occurrence number, then first slot);
    then each category's final occurrence, in order of the category's first
    slot. So [A,A,B] and [A,B,A] give [A1,A2,B1], and [A,B,B] gives [B1,A1,B2].
    """
    def slot(c, i):
        occ = F.size(F.filter(F.slice(categories, 1, i + 1), lambda x: x == c))
        total = F.size(F.filter(categories, lambda x: x == c))
        first = F.array_position(categories, c)
        final = occ == total
        return F.struct(
            final.alias("k1"),
            F.when(final, first).otherwise(occ).alias("k2"),
            first.alias("k3"),
            F.concat(c, occ.cast("string")).alias("label"),
        )

    return F.transform(F.array_sort(F.transform(categories, slot)), lambda s: s["label"])


def with_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("labels", occurrence_labels(F.transform(F.col("slate"), lambda s: s["category"])))


def with_gift_ids(df: DataFrame, gifts: Column, default: str | None = None) -> DataFrame:
    """Add ``gift_ids`` in label order and ``missing_label``: whether any
    label has no gift line. With a ``default``, such labels get it and none is missing."""
    df = df.withColumn("_gifts", gifts)
    if default is not None:
        known = lambda l: F.map_contains_key(F.col("_gifts"), l)
        ids = F.transform("labels", lambda l: F.when(known(l), F.try_element_at(F.col("_gifts"), l)).otherwise(F.lit(default)))
        return df.withColumn("gift_ids", ids).withColumn("missing_label", F.lit(False)).drop("_gifts")
    return (
        df.withColumn("gift_ids", F.transform(F.col("labels"), lambda l: F.try_element_at(F.col("_gifts"), l)))
        .withColumn("missing_label", F.exists(F.col("labels"), lambda l: ~F.map_contains_key(F.col("_gifts"), l)))
        .drop("_gifts")
    )


def explode_array(df: DataFrame, column: str, fields: list[str]) -> DataFrame:
    """One row per element of an array-of-struct column."""
    return df.select("account_id", F.explode(column).alias("_e")).select(
        "account_id", *[F.col("_e")[f].alias(f) for f in fields]
    )
