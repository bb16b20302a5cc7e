"""URL allow and block rules, applied by a sorted range join.

A host written with its labels reversed (``www.example.com`` becomes
``com.example.www.``) turns "this host and all its subdomains" into one
interval of keys. Pages and rules are sorted by that key; a sweep over each
sorted range keeps a stack of the rules whose intervals are open. Intervals
of hosts are nested or disjoint, so the top of the stack is always the most
specific host. Rules that span several ranges are handed to each of them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftrank.session import checkpoint_dir, ship_package

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lowered."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def host_key(host: Column) -> Column:
    """The host's labels from the last to the first, each ended by a dot; empty for no host."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


class OpenRules:
    """The stack of rules whose host interval holds the sweep's present key."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, dict[str, str]]] = []

    def move(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, verdict: str) -> None:
        self.move(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        paths = self.stack[-1][1]
        paths[path] = BLOCK if BLOCK in (verdict, paths.get(path)) else verdict

    def longest(self, path: str) -> tuple[str, str, str] | None:
        """Key, path and verdict of the longest open rule whose path starts ``path``."""
        best = None
        for key, paths in self.stack:
            fit = next((path[:n] for n in range(len(path), -1, -1) if path[:n] in paths), None)
            if fit is not None and (best is None or len(key) + len(fit) >= len(best[0]) + len(best[1])):
                best = key, fit, paths[fit]
        return best


def sweep(batches: Iterable[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge the pages of sorted ranges; each range starts with an empty stack."""
    place, open_rules = None, OpenRules()
    for batch in batches:
        out: list[tuple] = []
        for at, key, is_page, page, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns)):
            if at != place:
                place, open_rules = at, OpenRules()
            if not is_page:
                open_rules.add(key, path, verdict)
                continue
            open_rules.move(key)
            rule = open_rules.longest(path)
            name = ".".join(reversed(rule[0].split(".")[:-1])) + rule[1] if rule else None
            out.append((page, host, path, name, rule[2] if rule else default))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], batch.schema.field("id").type), *(pa.array(c, pa.string()) for c in columns[1:])],
            ["id", "host", "path", "rule", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A
    rule fits its host and all subdomains if the page's path starts with the
    rule's; a rule with an empty host fits every page. The longest rule (host
    and path together, then host) wins, and ``block`` wins over ``allow`` among
    equal ones. Pages without a fitting rule get ``default`` and a null rule,
    as do pages whose url is null or has no ``://``. Rules with a null host or
    verdict are ignored; a null path counts as empty. Repeated pages are
    judged one by one.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    # The hash deals out the pages of one busy host; the checkpoint pins the ranges.
    placed = (
        listed.withColumn("key", host_key(F.col("host"))).withColumn("deal", F.xxhash64("id", "path"))
        .repartitionByRange(parts, "key", "deal").withColumn("place", F.spark_partition_id()).checkpoint()
    )
    ends = placed.groupBy("place").agg(F.min("key").alias("low"), F.max("key").alias("high")).orderBy("place").collect()
    places, lows, highs = [r["place"] for r in ends], [r["low"].encode() for r in ends], [r["high"].encode() for r in ends]

    @F.udf("array<int>", useArrow=False)
    def crossed(key: str) -> list[int]:
        """Ranges that may hold keys starting with ``key``."""
        start = key.encode()
        return places[bisect_left(highs, start) : bisect_right(lows, start + b"\xff")]

    ready = rules.select(
        F.lower("host").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).where("host is not null and verdict is not null").withColumn("key", host_key(F.col("host")))
    copies = ready.select(F.explode(crossed("key")).alias("place"), "key", "host", "path", "verdict")
    id_type = placed.schema["id"].dataType.simpleString()
    both = placed.select("place", "key", F.lit(True).alias("is_page"), "id", "host", "path", F.lit(None).cast("string").alias("verdict")).union(
        copies.select("place", "key", F.lit(False), F.lit(None).cast(id_type), "host", "path", "verdict")
    )
    judged = both.repartition(parts, "place").sortWithinPartitions("place", "key", "is_page").mapInArrow(
        lambda batches: sweep(batches, default), f"id {id_type}, host string, path string, rule string, verdict string"
    )
    return judged.withColumnRenamed("id", id_col)
