"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes
of its word shingles. Fingerprints a few bits apart are found by multi-index
hashing: both halves of every fingerprint are looked up in a table of halves,
along with all halves one bit away, because two fingerprints that differ in at
most three bits differ in at most one bit of some half. Complete distances are
checked in the join. Exact copies share a fingerprint and are collapsed before
any lookup, so a large group of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftrank.llm.batches import as_bytes, text_runs
from giftrank.llm.components import connected_components
from giftrank.session import checkpoint_dir, ship_package

SEED = 42
HALF_BITS = 32
PIECE = 1 << 16  # shingles of a long text hashed at a time


def fingerprint(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned integer; 0 without words."""
    words = text.lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, PIECE):
        part = words[start : min(start + PIECE, count) + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, bits)`` per document, the fingerprint as a signed 64-bit integer."""
    ship_package(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches):
            bits = np.array([fingerprint(t, shingle) for t in as_bytes(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["id", "bits"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, bits bigint")


def near_links(bits: DataFrame, distance: int) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints at most ``distance`` (0 to 3) bits apart.

    Of two halves one bit apart, the one that has the bit set is the one that
    clears it and looks the other up, so every link is found from one side.
    """
    if not 0 <= distance <= 3:
        raise ValueError("distance must be 0 to 3: two halves with one free bit each cover no more")
    halves = F.explode(
        F.array(
            F.struct(F.lit(0).alias("side"), F.shiftrightunsigned("bits", HALF_BITS).alias("half")),
            F.struct(F.lit(1).alias("side"), F.col("bits").bitwiseAND((1 << HALF_BITS) - 1).alias("half")),
        )
    )
    table = bits.select(F.col("bits").alias("b"), halves.alias("h")).select("b", "h.side", "h.half")
    masks = F.array(*[F.lit(1 << i).cast("bigint") for i in range(HALF_BITS)])
    ball = F.concat(
        F.array("half"),
        F.transform(F.filter(masks, lambda m: F.col("half").bitwiseAND(m) != 0), lambda m: F.col("half").bitwiseXOR(m)),
    )
    probes = table.select(F.col("b").alias("a"), "side", F.explode(ball).alias("half"), F.col("half").alias("own"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    found = probes.join(table, ["side", "half"]).where((apart <= distance) & (F.col("a") != F.col("b")) & ((F.col("own") != F.col("half")) | (F.col("a") < F.col("b"))))
    return found.select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that can be reached over links of at most
    ``distance`` bits, the document's own included.

    Texts that are null, empty or only white space have fingerprint zero and
    are linked with each other like any others. Texts shorter than a shingle
    count as one shingle. An empty table gives an empty result; other columns
    of ``docs`` play no part.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    classes = marked.groupBy("bits").agg(F.min("id").alias("first")).checkpoint()
    members = connected_components(near_links(classes.select("bits"), distance))
    roots = classes.join(members, classes["bits"] == members["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    smallest = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    named = roots.join(smallest, "root").select("bits", "component_id")
    return marked.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose component has a smaller id.

    Ids must be unique: rows repeating an id stay or go together.
    """
    found = near_duplicates(docs, shingle, distance, id_col, text_col)
    extra = found.where(F.col("component_id") != F.col(id_col)).select(F.col(id_col).alias("_extra_id"))
    return docs.join(extra, docs[id_col] == extra["_extra_id"], "left_anti")
