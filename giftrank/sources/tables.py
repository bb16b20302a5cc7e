"""Declared schemas of the input tables and scans over them.

Every read names its schema, so a file that drifts from it fails loudly
instead of silently changing a column type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "game_events": (
        "account_id bigint, event_time timestamp_ntz, event_date date, event_name string, "
        "reason string, item_list string, paid_amount bigint, ingested_at timestamp_ntz"
    ),
    "accounts": "account_id bigint, registered_at timestamp_ntz, platform string",
    "catalog": "line_no int, item string, category string",
    "gifts": "line_no int, label string, gift_id string",
    "item_factors": "item string, factors array<double>, bias double",
    "account_factors": "account_id bigint, factors array<double>, bias double",
    "ledger": "account_id bigint, claimed_on date",
    "audience_list": "account_id bigint",
    "testers": "line_no bigint, tester_id string, test_group string",
}


@dataclass(frozen=True)
class Tables:
    """A folder of tables, some of them replaced by other DataFrames. Jobs take
    it wherever they take a folder."""

    folder: str
    replaced: dict[str, DataFrame]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str | Tables, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    if isinstance(base, Tables):
        return base.replaced[name] if name in base.replaced else read_table(spark, base.folder, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
