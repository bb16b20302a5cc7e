"""Files exchanged with the outside caller: the audience CSV and the
cool-down ledger as a JSON object."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftrank.operators.indexing import range_index

AUDIENCE_HEADER = "#account_id"


def write_audience_csv(audience: DataFrame, path: str) -> None:
    """Headed CSV, one id per line, header ``#account_id`` in every part file.

    The writer quotes a field that starts with its comment character ('#' by
    default); naming a control character as the comment keeps the header bare.
    """
    (
        audience.select(F.col("account_id").cast("string").alias(AUDIENCE_HEADER))
        .write.mode("errorifexists")
        .option("header", True)
        .option("comment", "\u0001")
        .csv(path)
    )


def read_audience_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an audience CSV back with bigint ids (header line skipped)."""
    return spark.read.schema("account_id bigint").option("header", True).option("mode", "FAILFAST").csv(path)


def write_ledger_json(ledger: DataFrame, path: str) -> None:
    """Write the ledger as one JSON object ``{"<id>": "" | "YYYY-MM-DD", ...}``.

    The object is laid out one entry per line and written in account order
    across ordered part files, so their concatenation is the object while no
    single task ever holds the whole ledger: the first entry line carries no
    comma, every later one starts with one, and '{' and '}' are lines of
    their own.
    """
    entries = ledger.select(
        "account_id",
        F.to_json(
            F.create_map(
                F.col("account_id").cast("string"),
                F.coalesce(F.date_format("claimed_on", "yyyy-MM-dd"), F.lit("")),
            )
        ).alias("obj"),
    )
    indexed = range_index(entries, ["account_id"], name="pos")
    body = indexed.select(
        F.col("pos").alias("k"),
        F.concat(F.when(F.col("pos") > 0, F.lit(",")).otherwise(F.lit("")), F.expr("substring(obj, 2, length(obj) - 2)")).alias("value"),
    )
    spark = ledger.sparkSession
    braces = spark.createDataFrame([(-1, "{"), (2 ** 62, "}")], "k bigint, value string")
    body.unionByName(braces).orderBy("k").select("value").write.mode("errorifexists").text(path)


def read_ledger_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger JSON object back: keys to bigint ids, '' to NULL dates.

    Accepts the object compact on one line or spread one entry per line.
    """
    lines = spark.read.text(path).select(F.trim("value").alias("v"))
    inner = lines.select(F.regexp_replace(F.regexp_replace("v", r"^[{,\s]+", ""), r"[},\s]+$", "").alias("v")).where(
        F.col("v") != ""
    )
    entries = inner.select(
        F.explode(F.from_json(F.concat(F.lit("{"), F.col("v"), F.lit("}")), "map<string,string>")).alias("key", "value")
    )
    return entries.select(
        F.col("key").cast("bigint").alias("account_id"),
        F.when(F.col("value") == "", F.lit(None)).otherwise(F.to_date("value")).cast("date").alias("claimed_on"),
    )
