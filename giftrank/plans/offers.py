"""Scoring and offer jobs: from the factor model and the audience to three
gift ids per account, and the ledger update that follows."""

from __future__ import annotations

import datetime as dt
import hashlib
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank import config
from giftrank.operators import offers as off
from giftrank.operators import slates as sl
from giftrank.plans.audience import refreshed_ledger
from giftrank.plans.interactions import minmax_scale
from giftrank.plans.stores import StopAfter, Store
from giftrank.session import as_of_value, checkpoint_dir, version_key
from giftrank.sources import dimensions as dims
from giftrank.sources.tables import Tables, read_table

OFFERS_SCHEMA = "account_id string, gift_ids array<string>, avg_score double, tier string, group string"


def ranked_items(spark: SparkSession, base: str, ids: DataFrame, weights: DataFrame | None = None, n: int | None = None) -> DataFrame:
    """Model items in order of score for the accounts in ``ids`` that the model
    knows, less those that ``weights`` has for them."""
    known = sl.known_accounts(ids, read_table(spark, base, "account_factors"))
    if weights is None:
        known = known.withColumn("seen", F.lit(None).cast("array<string>"))
    else:
        known = known.join(sl.seen_items(weights, ids), "account_id", "left")
    items = sl.with_item_categories(read_table(spark, base, "item_factors"), dims.load_catalog(spark, base))
    return sl.ranked_items(known, items, n)


def slate_frame(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                audience: DataFrame | None = None, n: int = config.N_CANDIDATES, k: int = config.SLATE_SIZE,
                marker: str = config.EXCLUDE_MARKER, seed: int = config.SEED,
                weights: DataFrame | None = None) -> DataFrame:
    """One row per scorable audience account holding every step of its slate
    as array columns: ``candidates``, ``allowed``, ``top``,
    ``slate`` (NULL when nothing survives), ``mean``, ``labels``.

    ``weights`` are the scaled cells the model was fitted on (stored with
    each model version); without them they are recomputed from the log.
    """
    as_of = as_of_value(spark, as_of)
    audience = read_table(spark, base, "audience_list") if audience is None else audience
    ids = sl.audience_ids(audience)
    catalog = dims.load_catalog(spark, base)
    weights = minmax_scale(spark, base, as_of, since) if weights is None else weights
    df = sl.with_allowed(ranked_items(spark, base, ids, weights, n), marker)
    df = sl.with_top_slate(df, k)
    df = sl.with_backfill(df, dims.allowed_category_array(catalog, marker), k, seed)
    df = sl.with_mean(df, k)
    return sl.with_labels(df)


def score_items(spark: SparkSession, base: str) -> DataFrame:
    """Every model item scored for every audience account known to the model."""
    ids = sl.audience_ids(read_table(spark, base, "audience_list"))
    return sl.explode_array(ranked_items(spark, base, ids), "candidates", ["item", "score"])


def unseen_items(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Scored items minus the ones the account already bought."""
    as_of = as_of_value(spark, as_of)
    ids = sl.audience_ids(read_table(spark, base, "audience_list"))
    df = ranked_items(spark, base, ids, minmax_scale(spark, base, as_of, since))
    return sl.explode_array(df, "candidates", ["item", "score"])


def top_candidates(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                   n: int = config.N_CANDIDATES) -> DataFrame:
    """The best ``n`` unseen items per account with their rank."""
    return sl.explode_array(slate_frame(spark, base, as_of, since, n=n), "candidates", ["rank", "item", "score"])


def categorize_candidates(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Candidates with their category."""
    return sl.explode_array(slate_frame(spark, base, as_of, since), "candidates", ["rank", "item", "score", "category"])


def exclude_categories(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                       marker: str = config.EXCLUDE_MARKER) -> DataFrame:
    """Candidates outside the progression categories, original ranks kept."""
    return sl.explode_array(slate_frame(spark, base, as_of, since, marker=marker), "allowed",
                            ["rank", "item", "score", "category"])


def top_slate(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
              k: int = config.SLATE_SIZE) -> DataFrame:
    """First ``k`` allowed candidates per account."""
    return sl.explode_array(slate_frame(spark, base, as_of, since, k=k), "top", ["slot", "item", "category", "score"])


def backfill_slate(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                   k: int = config.SLATE_SIZE) -> DataFrame:
    """Slates padded to ``k`` slots with random allowed categories."""
    df = slate_frame(spark, base, as_of, since, k=k).where(F.col("slate").isNotNull())
    return sl.explode_array(df, "slate", ["slot", "item", "category", "score"])


def unscorable_accounts(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Audience accounts that get no offer: unknown to the model, or left
    without any candidate."""
    ids = sl.audience_ids(read_table(spark, base, "audience_list"))
    slates = slate_frame(spark, base, as_of, since).select("account_id", "slate")
    known = read_table(spark, base, "account_factors").select("account_id", F.lit(True).alias("known"))
    return (
        ids.join(slates, "account_id", "left")
        .join(known, "account_id", "left")
        .where(F.col("slate").isNull())
        .select(
            "account_id",
            F.when(F.col("known").isNull(), F.lit("unknown")).otherwise(F.lit("no_candidates")).alias("reason"),
        )
    )


def scored_slates(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                  audience: DataFrame | None = None, weights: DataFrame | None = None) -> DataFrame:
    """Accounts with a full slate, checkpointed: the tier edges and every
    output read the same rows."""
    checkpoint_dir(spark)
    return slate_frame(spark, base, as_of, since, audience, weights=weights).where(F.col("slate").isNotNull()).checkpoint(eager=True)


def collect_slates(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """One row per account with its slate as ordered lists."""
    df = slate_frame(spark, base, as_of, since).where(F.col("slate").isNotNull())
    return df.select(
        "account_id",
        F.transform("slate", lambda s: s["item"]).alias("items"),
        F.transform("slate", lambda s: s["category"]).alias("categories"),
        F.transform("slate", lambda s: s["score"]).alias("scores"),
    )


def mean_score(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Mean of each slate's scores raised to 0."""
    return slate_frame(spark, base, as_of, since).where(F.col("slate").isNotNull()).select("account_id", "mean")


def score_tiers(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """low / medium / high at the exact tercile edges of the day's means."""
    means = scored_slates(spark, base, as_of, since).select("account_id", "mean")
    return off.score_tiers(means)


def approx_score_tiers(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                       eps: float = 0.01) -> DataFrame:
    """Tiers from approximate tercile edges, for very large audiences."""
    means = scored_slates(spark, base, as_of, since).select("account_id", "mean")
    return off.score_tiers(means, approximate=True, eps=eps)


def round_scores(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Means rounded half to even at two decimals."""
    return off.round_scores(mean_score(spark, base, as_of, since)).select("account_id", "mean", "avg_score")


def assign_groups(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                  split: bool = False, seed: int = config.SEED) -> DataFrame:
    """Experiment arm per offered account; everyone in A unless ``split``."""
    return off.assign_groups(score_tiers(spark, base, as_of, since), split, seed).select("account_id", "tier", "group")


def occurrence_labels(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Gift-table labels of each slate's categories."""
    df = slate_frame(spark, base, as_of, since).where(F.col("slate").isNotNull())
    return df.select("account_id", "labels")


def _require_labels(df: DataFrame) -> None:
    """Stop the batch if any slate names a label the gift table lacks."""
    missing = df.where(F.col("missing_label"))
    if not missing.isEmpty():
        sample = [r.labels for r in missing.select("labels").limit(5).collect()]
        raise RuntimeError(f"gift labels missing from the gift table, batch stopped; e.g. slates {sample}")


def map_gifts(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE) -> DataFrame:
    """Gift ids of each slate's labels in label order; fails if any label
    has no gift line."""
    slates = scored_slates(spark, base, as_of, since)
    df = sl.with_gift_ids(slates, dims.gift_map(dims.load_gifts(spark, base)))
    _require_labels(df)
    return df.select("account_id", "gift_ids")


def offers_frame(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                 audience: DataFrame | None = None, split: bool = False, seed: int = config.SEED,
                 weights: DataFrame | None = None, default_gift: str | None = None) -> DataFrame:
    """Offer rows for the audience, checked for missing gift labels before
    anything is written, unless a ``default_gift`` stands in for them."""
    slates = scored_slates(spark, base, as_of, since, audience, weights)
    df = sl.with_gift_ids(slates, dims.gift_map(dims.load_gifts(spark, base)), default_gift)
    _require_labels(df)
    tiered = off.score_tiers(df.select("account_id", "mean", "gift_ids"))
    grouped = off.assign_groups(off.round_scores(tiered), split, seed)
    return off.offer_rows(grouped)


def batch_key(audience: DataFrame, since: dt.date, split: bool = False, model: str = "") -> str:
    """A name for the batch of offers of an audience and its parameters, whatever the order of the accounts."""
    ids = sl.audience_ids(audience).agg(F.count("*"), F.sum(F.xxhash64("account_id").cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((*ids, since, split, model)).encode()).hexdigest()[:16]


def write_offers(spark: SparkSession, base: str | Tables, as_of: dt.datetime, since: dt.date, audience: DataFrame,
                 st: Store, key: str, split: bool = False, weights: DataFrame | None = None,
                 stop_after: str | None = None) -> DataFrame:
    """Write the offers of a batch, then their report records. Steps that were
    committed are reused. Fails before any write if a gift label is missing or
    nobody gets an offer."""
    offers = st.daily("offers", as_of, OFFERS_SCHEMA, key)
    if offers is None:
        fresh = offers_frame(spark, base, as_of, since, audience, split, weights=weights)
        if fresh.isEmpty():
            raise RuntimeError(f"no offers for {as_of}")
        offers = st.write_daily("offers", fresh, as_of, OFFERS_SCHEMA, key)
    if stop_after == "offers":
        raise StopAfter("offers")
    if st.daily("report", as_of, key=key) is None:
        ts = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())
        st.write_daily("report", off.report_records(offers, ts), as_of, key=key)
    if stop_after == "report":
        raise StopAfter("report")
    return offers


def recommend(spark: SparkSession, base: str | Tables, as_of=None, since: dt.date = config.SINCE,
              audience: DataFrame | None = None, store: str | None = None, split: bool = False,
              ledger: DataFrame | None = None, stop_after: str | None = None) -> DataFrame:
    """Score the audience and write offers, report records and, last, the
    ledger version with every offered account pending. Repeating a run whose
    steps were committed reuses them; another audience makes its own offers.
    """
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    audience = read_table(spark, base, "audience_list") if audience is None else audience
    key = batch_key(audience, since, split)
    offers = write_offers(spark, base, as_of, since, audience, st, key, split, stop_after=stop_after)
    st.record_offers(st.ledger_before(base, as_of) if ledger is None else ledger, offers, as_of, key)
    return offers


def recommend_offers(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                     store: str | None = None) -> DataFrame:
    """Offers for the given audience list, with the ledger updated from the
    refreshed ledger of the same run time."""
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    ledger = refreshed_ledger(spark, base, as_of, st.ledger_before(base, as_of))
    return recommend(spark, base, as_of, since, store=st.root, ledger=ledger)


def deliver_report(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE, event_name: str = "free_gift_offer",
                   default: str = "empty", store: str | None = None) -> DataFrame:
    """The day's offers as the JSON report that the receiving system reads: one
    object per account and line, read back from the written files. Labels that
    the gift sheet lacks get the ``default`` gift id. Once the report is
    complete, every offered account is pending in a new ledger version.
    Fails if nobody gets an offer."""
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    audience = read_table(spark, base, "audience_list")
    key = batch_key(audience, since, model=f"report {event_name} {default}")
    offers = st.daily("offers", as_of, OFFERS_SCHEMA, key)
    if offers is None:
        offers = st.write_daily("offers", offers_frame(spark, base, as_of, since, audience, default_gift=default), as_of, OFFERS_SCHEMA, key)
    if offers.isEmpty():
        raise RuntimeError(f"no offers for {as_of}")
    path = f"{st.root}/report_json/{version_key(as_of)}-{uuid4().hex[:8]}"
    ts = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp())
    off.report_records(offers, ts, event_name).select("record").write.text(path)
    st.record_offers(refreshed_ledger(spark, base, as_of, st.ledger_before(base, as_of)), offers, as_of, key)
    return off.reported_offers(spark.read.schema(off.REPORT).json(path))


def record_offers(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                  store: str | None = None) -> DataFrame:
    """The ledger version written after today's offers."""
    as_of = as_of_value(spark, as_of)
    st = Store(spark, store)
    recommend_offers(spark, base, as_of, since, store=st.root)
    return st.ledger_after(as_of)


def override_recipients(spark: SparkSession, base: str, as_of=None, since: dt.date = config.SINCE,
                        n: int | None = None) -> DataFrame:
    """Today's offers for the audience list with the first ``n`` of them (in
    account order) sent to the listed test recipients and groups instead; for
    checking the receiving system end to end without reaching real players."""
    testers = read_table(spark, base, "testers").select(
        F.col("line_no").alias("pos"), F.col("tester_id").alias("account_id"), F.col("test_group").alias("group")
    )
    return off.override_recipients(offers_frame(spark, base, as_of, since), testers, n)
