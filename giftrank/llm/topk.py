"""Exact top-k vector search over a bit-sliced index.

Vectors are quantised to integers and stored column by column as bit slices:
slice ``i`` of a component is a bitmap holding bit ``i`` of that component for
every row of a block. A query's inner products with a whole block are then
sums of bitmaps, made with a few word-wide logic operations per slice, and the
best rows are read off the sum's slices from the most significant one down.

Index blocks have a fixed size. Every query is sent to each block and streams by
its index, so a table with more blocks than cores is never copied; with fewer
blocks, several tasks share a block's queries, each with an index of its own.
A block returns at most ``k`` rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from giftrank.session import checkpoint_dir, ship_package

BLOCK_ROWS = 1 << 16
BLOCK_QUERIES = 1 << 9  # that are worth another index of a block

Slices = list[np.ndarray]  # least significant first


def to_slices(values: np.ndarray, width: int) -> Slices:
    """Bitmaps of the non-negative ``values``, one for each of ``width`` bits."""
    words = -(-len(values) // 64)
    out = []
    for i in range(width):
        bits = np.zeros(words * 64, np.uint8)
        bits[: len(values)] = (values >> i) & 1
        out.append(np.packbits(bits, bitorder="little").view(np.uint64))
    return out


class SlicedBlock:
    """Bit slices of a block of quantised vectors, rows in order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.rows = len(ids)
        self.low = vectors.min(0)
        shifted = vectors - self.low  # from zero up, so no slice needs a sign
        self.widths = [int(x).bit_length() for x in shifted.max(0)]
        self.slices = [to_slices(shifted[:, d], w) for d, w in enumerate(self.widths)]
        self.all = to_slices(np.ones(self.rows, np.int64), 1)[0]

    def scores(self, query: np.ndarray) -> tuple[Slices, int]:
        """Slices of every row's inner product with the query, less a constant,
        and that constant.

        A negative weight takes the complement of a slice, so that all terms
        are added. Terms of equal significance are added three at a time: the
        sum bit stays, the carry moves one slice up.
        """
        columns: list[Slices] = []
        base = int(self.low @ query)
        for d in np.flatnonzero(query):
            weight, slices = int(query[d]), self.slices[d]
            if weight < 0:
                base += weight * ((1 << len(slices)) - 1)
                slices = [~s for s in slices]
                weight = -weight
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    for i, s in enumerate(slices):
                        while len(columns) <= shift + i:
                            columns.append([])
                        columns[shift + i].append(s)
        total: Slices = []
        at = 0
        while at < len(columns):
            column = columns[at]
            if len(column) > 1 and at + 1 == len(columns):
                columns.append([])
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.insert(0, half ^ c)
                columns[at + 1].append((a & b) | (half & c))
            if len(column) == 2:
                a, b = column
                columns[at + 1].append(a & b)
                column = [a ^ b]
            total.append(column[0] if column else np.zeros_like(self.all))
            at += 1
        return total, base

    def top(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows, without rows of the id ``own``.

        ``sure`` are rows above the boundary, ``tied`` those equal so far. Rows
        still tied after the last slice have equal scores: the smallest ids win.
        """
        total, base = self.scores(query)
        tied = self.all.copy()
        for at in range(self.ids.searchsorted(own), self.ids.searchsorted(own, side="right")):
            tied[at >> 6] &= ~np.uint64(1 << (at & 63))
        sure, n_sure = np.zeros_like(tied), 0
        for s in reversed(total):
            ones = tied & s
            n = int(np.bitwise_count(ones).sum())
            if n_sure + n > k:
                tied = ones
            else:
                sure |= ones
                n_sure += n
                tied &= ~s
                if n_sure == k:
                    break
        at = np.concatenate([self._rows(sure), self._rows(tied)[: k - n_sure]])
        values = np.zeros(len(at), np.int64)
        for i, s in enumerate(total):
            values += (s[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << i
        return self.ids[at], values + base

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little", count=self.rows))


def quantised(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component as an integer, or null if the
    vector is null or empty or any component is null or not finite."""
    wide = vector.cast("array<double>")
    usable = (F.size(wide) > 0) & F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(wide, lambda x: F.floor(x * scale).cast("bigint")))


def _matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """One row per vector, padded with zeros or cut to ``width``, by default that of the longest."""
    lengths = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), lengths)
    at = np.arange(len(row)) - np.repeat(lengths.cumsum() - lengths, lengths)
    out = np.zeros((len(vectors), lengths.max() if width is None else width), np.int64)
    inside = at < out.shape[1]
    out[row[inside], at[inside]] = vectors.flatten().to_numpy()[inside]
    return out


def _build_index(held: list[pa.RecordBatch]) -> SlicedBlock:
    parts = [_matrix(part["v"]) for part in held]
    width = max(p.shape[1] for p in parts)
    return SlicedBlock(np.concatenate([part["id"].to_numpy() for part in held]), np.vstack([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts]))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
          vector_col: str = "embedding", block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``is_query`` picks the queries among the rows; every other row is a
    candidate. Fewer than ``k`` candidates give fewer rows. Equal scores go to
    the smaller id. Rows without an id or with an unusable vector (see
    ``quantised``) take no part; a shorter vector counts as padded with zeros.
    Rows sharing the query's id count as the query itself.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    ready = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), quantised(F.col(vector_col), scale).alias("v"), is_query.alias("q")
    ).where("id is not null and v is not null").checkpoint()
    size = ready.agg(F.count("*").alias("n"), F.count_if("q").alias("q")).first()
    n_blocks = -(-size["n"] // block_rows) or 1
    shares = max(1, min(-(-spark.sparkContext.defaultParallelism // n_blocks), -(-size["q"] // block_queries)))

    # Hashed ids spread equal vectors over the blocks.
    hashed = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n))
    every = lambda n, step: F.explode(F.sequence(F.lit(0), F.lit((n - 1) * step), F.lit(step)))
    rows = ready.select((hashed(n_blocks, 1) * shares).alias("first"), every(shares, 1).alias("n"), F.lit(0).alias("asked"), "id", "v")
    queries = ready.where("q").select(hashed(shares, 2).alias("first"), every(n_blocks, shares).alias("n"), F.lit(1).alias("asked"), "id", "v")
    parts = min(n_blocks * shares, int(spark.conf.get("spark.sql.shuffle.partitions")))
    met = rows.union(queries).select((F.col("first") + F.col("n")).alias("task"), "asked", "id", "v")
    met = met.repartition(parts, "task").sortWithinPartitions("task", "asked")  # a block before its queries

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held, index = None, [], None
        for batch in batches:
            tasks, asked = batch["task"].to_numpy(), batch["asked"].to_numpy()
            cuts = (np.flatnonzero(np.diff(tasks) | np.diff(asked)) + 1).tolist()
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                part = batch.slice(start, stop - start)
                if not part.num_rows:
                    continue
                if tasks[start] != task:
                    task, held, index = tasks[start], [], None
                if not asked[start]:
                    held.append(part)
                    continue
                if held:
                    index, held = _build_index(held), []
                if index is None:  # no row was dealt to this block
                    continue
                own = part["id"].to_numpy()
                found = [index.top(query, i, k) for i, query in zip(own, _matrix(part["v"], len(index.widths)))]
                owners = own.repeat([len(ids) for ids, _ in found])
                columns = owners, *(np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["query_id", "vec_id", "score"])

    best = met.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
