"""The two hand-kept sheets: item catalog and gift table.

Both are small and fixed in size. Joins with them carry no hint: Spark
broadcasts a sheet while its size is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank import config
from giftrank.sources.tables import read_table

CATALOG_SHEET = "item string, category string"
GIFTS_SHEET = "label string, gift_id string"


def read_sheet_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one headed UTF-8 CSV export of a sheet with a declared schema, and
    number its lines from 1 as ``line_no``.

    Values are kept as written: blanks and leading zeros stay, a quoted value
    may hold line breaks and doubled quotes, ``""`` is an empty text and
    nothing at all is NULL. Other headers than the declared ones are an error.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", "\u0000")  # no text of a sheet, so an empty text isn't taken for NULL
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
        # A file with multi-line values is read by one task, so its rows are numbered in order.
        .select((F.monotonically_increasing_id() + 1).cast("int").alias("line_no"), "*")
    )


def dedupe_catalog(sheet: DataFrame) -> DataFrame:
    """One row per exact item key with the category of its highest line."""
    return sheet.groupBy("item").agg(
        F.max_by("category", "line_no").alias("category")
    )


def dedupe_gifts(sheet: DataFrame) -> DataFrame:
    """One row per exact label with the gift id of its lowest line."""
    return sheet.groupBy("label").agg(F.min_by("gift_id", "line_no").alias("gift_id"))


def load_catalog(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_catalog(read_table(spark, base, "catalog"))


def load_gifts(spark: SparkSession, base: str) -> DataFrame:
    return dedupe_gifts(read_table(spark, base, "gifts"))


def gift_map(gifts: DataFrame) -> Column:
    """The deduplicated gift table, a hand-kept sheet, as one scalar map label -> gift id."""
    return gifts.agg(
        F.map_from_entries(F.collect_list(F.struct("label", "gift_id"))).alias("m")
    ).scalar()


def allowed_categories(catalog: DataFrame, marker: str = config.EXCLUDE_MARKER) -> DataFrame:
    """Distinct non-NULL categories of the deduplicated catalog that may be offered."""
    return (
        catalog.where(F.col("category").isNotNull() & ~F.col("category").contains(marker))
        .select("category")
        .distinct()
    )


def allowed_category_array(catalog: DataFrame, marker: str = config.EXCLUDE_MARKER) -> Column:
    """The allowed categories as one sorted scalar array."""
    return allowed_categories(catalog, marker).agg(
        F.sort_array(F.collect_list("category")).alias("c")
    ).scalar()


def missing_gift_labels(catalog: DataFrame, gifts: DataFrame,
                        marker: str = config.EXCLUDE_MARKER, slate_size: int = config.SLATE_SIZE) -> DataFrame:
    """Labels category+n (n = 1..slate_size) of allowed categories with no gift line."""
    occurrences = F.sequence(F.lit(1), F.lit(slate_size))
    labels = (
        allowed_categories(catalog, marker)
        .select("category", F.explode(occurrences).alias("n"))
        .select(F.concat(F.col("category"), F.col("n").cast("string")).alias("label"))
    )
    return labels.join(gifts.select("label"), "label", "left_anti")
