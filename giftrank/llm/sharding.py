"""Shards of equal size in bytes, by a distributed histogram sort.

Documents are ordered by a key made of the hashes of their text and of their
id, so that copies of a text lie next to each other, yet any run of copies can
be cut. The borders between shards are found without sorting: each pass counts
the exact bytes below a few thousand candidate keys, keeps the best candidate
for every border, and looks more closely where none is good enough. Only then
do the documents move, once, to their shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftrank.session import checkpoint_dir

DIGITS = 3  # hexadecimal digits refined in a pass: 4,096 candidates per border
TOLERANCE = 0.001  # of a shard's size, by which a border may be off
ROW_BYTES = 8  # counted for every document besides its text
AFTER = "G"  # sorts behind every hexadecimal digit


def content_key(text: Column, doc_id: Column) -> Column:
    """32 hexadecimal digits: the hash of the text, then that of the id."""
    digits = lambda c: F.lpad(F.hex(F.xxhash64(c)), 16, "0")
    return F.concat(digits(text), digits(doc_id))


def find_borders(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[str]:
    """The ``shards - 1`` keys at which shards 1, 2, ... start.

    ``sizes`` has ``key`` and ``size``. A border lies within ``tolerance`` of
    its place, or as near as the sizes of single documents allow.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    # Of every open border: the bytes wanted below it, the digits known so far, and the bytes below those.
    open_ = {n: (total * n / shards, "", 0) for n in range(1, shards)}
    borders: dict[int, str] = {}
    while open_:
        known = len(next(iter(open_.values()))[1])
        within = F.substring("key", 1, known).isin(sorted({prefix for _, prefix, _ in open_.values()}))
        counts = sizes.where(within).groupBy(F.substring("key", 1, known + DIGITS).alias("digits")).agg(
            F.sum("size").alias("size"), F.count("*").alias("n"), F.min("key").alias("first"), F.max("key").alias("last")
        ).orderBy("digits").collect()
        refined = {}
        for n, (wanted, prefix, below) in open_.items():
            borders[n] = prefix + AFTER
            for row in counts:
                if not row["digits"].startswith(prefix):
                    continue
                if below + row["size"] < wanted:
                    below += row["size"]
                    continue
                before, after = wanted - below, below + row["size"] - wanted
                borders[n] = row["digits"] if before <= after else row["digits"] + AFTER
                if min(before, after) > tolerance * total / shards and row["first"] != row["last"]:
                    refined[n] = (wanted, row["digits"], below)
                break
        open_ = refined
    return [borders[n] for n in range(1, shards)]


def shard_by_bytes(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                   shard_col: str = "shard", slot_col: str = "slot") -> DataFrame:
    """``docs`` with the shard of each row, from 0, and its slot there, gapless from 0.

    Shards have nearly equal sizes: the UTF-8 bytes of the texts (none for a
    null text) and eight for each row. Repeated rows keep their own slots. An
    empty table gives an empty result. Columns that have the names of the new
    ones are replaced.
    """
    checkpoint_dir(docs.sparkSession)
    key = content_key(F.col(text_col), F.col(id_col))
    sizes = docs.select(key.alias("key"), (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long").alias("size")).checkpoint()
    borders = find_borders(sizes, shards)
    shard = reduce(lambda n, border: n + (F.col("key") >= border).cast("int"), borders, F.lit(0))
    # Digits of the id's hash split a shard evenly into runs that are numbered by themselves.
    run = F.substring("key", 17, 2)
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy(shard.alias("shard"), run.alias("run")).count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).select("row", "key", shard.alias("shard"), run.alias("run"))
    placed = rows.withColumn("at", F.row_number().over(Window.partitionBy("shard", "run").orderBy("key")) - 1)
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in (shard_col.lower(), slot_col.lower())]
    # At most 256 runs in each shard.
    return placed.join(F.broadcast(starts), ["shard", "run"]).select(
        *kept, F.col("shard").alias(shard_col), (F.col("start") + F.col("at")).cast("long").alias(slot_col)
    )
