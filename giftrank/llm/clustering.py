"""Exact k-means over blocks of vectors that lie close together.

Vectors are put in the order of a Hilbert curve and cut into blocks, each with
a zone map: the lowest and highest value of every component. How far a centroid
is from that box at least, and how far the nearest one can be at most, leaves
few centroids that any vector of the block may belong to. Only with these are
the block's vectors compared, all at once.

The order only decides how many centroids are left out, never the result. All
arithmetic is on integers. A pass moves sums by cluster, not vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftrank.llm.topk import quantised
from giftrank.session import checkpoint_dir, ship_package

CURVE_BITS = 4  # steps per component, as a power of two, that the curve tells apart
BLOCK_ROWS = 256
FLOAT_EXACT = 1 << 21  # sums of squares of up to 128 smaller integers are exact as doubles

BLOCK = "ids array<bigint>, vectors array<bigint>, low array<bigint>, high array<bigint>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on a Hilbert curve of each row of small non-negative integers,
    as bytes that sort like it (Skilling, "Programming the Hilbert curve", 2004)."""
    x = cells.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):  # undo the turns that each level gives to the next
        low = np.uint32((1 << bit) - 1)
        for axis in x:
            flip = (axis >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ axis) & low).astype(np.uint32)
            x[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for n in range(1, len(x)):
        x[n] ^= x[n - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint32)
    x ^= turn
    levels = [(x >> bit & 1).T for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.hstack(levels).astype(np.uint8), axis=1)


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def curve_blocks(rows: DataFrame, width: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows(id, v)`` in blocks along the curve, each with its zone map.

    Equal vectors are dealt out by id, so that no task gets all of them."""
    ends = rows.agg(*(f(F.col("v")[n]) for f in (F.min, F.max) for n in range(width))).first()
    low = np.array([x or 0 for x in ends[:width]], np.int64)
    span = np.array([x or 0 for x in ends[width:]], np.int64) - low + 1

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            share = (_matrix(batch.column(1), width) - low) / span
            keys = hilbert_keys((share * (1 << CURVE_BITS)).astype(np.uint32), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())], ["id", "v", "key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                part = batch.slice(start, block_rows)
                v = _matrix(part.column(1), width)
                parts = (part.column(0).to_numpy()[None], v.reshape(1, -1), v.min(0)[None], v.max(0)[None])
                yield pa.RecordBatch.from_arrays([_lists(p) for p in parts], ["ids", "vectors", "low", "high"])

    ordered = rows.mapInArrow(keyed, "id bigint, v array<bigint>, key binary").withColumn("deal", F.xxhash64("id"))
    ordered = ordered.repartitionByRange("key", "deal").sortWithinPartitions("key", "deal").select("id", "v")
    return ordered.mapInArrow(cut, BLOCK).checkpoint()


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to some vector of the box."""
    below, above = low - centroids, centroids - high
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(least <= most.min())


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first among equals, and the squared distance."""
    largest = max(np.abs(vectors).max(), np.abs(centroids).max())
    kind = np.float64 if largest < FLOAT_EXACT and vectors.shape[1] <= 128 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    distances = (c * c).sum(1) - 2 * (v @ c.T)
    at = distances.argmin(1)
    return at, (distances[np.arange(len(v)), at] + (v * v).sum(1)).astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, vectors, clusters and squared distances, a block at a time."""
    width = centroids.shape[1]
    for batch in batches:
        for n in range(batch.num_rows):
            ids, vectors, low, high = (c[n].values.to_numpy() for c in batch.columns)
            near = candidates(low, high, centroids)
            at, distance = nearest(vectors := vectors.reshape(-1, width), centroids[near])
            yield ids, vectors, near[at], distance


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Size and summed vectors of every cluster that is not empty."""
    width = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), width + 1), np.int64)
        for _, vectors, clusters, _ in _assigned(batches, centroids):
            np.add.at(total[:, 1:], clusters, vectors)
            total[:, 0] += np.bincount(clusters, minlength=len(centroids))
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), _lists(total[used])], ["cluster", "sums"])

    found = blocks.mapInArrow(sums, "cluster int, sums array<bigint>").groupBy("cluster").agg(
        *(F.sum(F.col("sums")[n].cast("decimal(38,0)")) for n in range(width + 1))
    ).collect()
    return {r[0]: (int(r[1]), [int(x) for x in r[2:]]) for r in found}


def k_means(vectors: DataFrame, first: Column, k: int = 40, rounds: int = 5, scale: int = 256, width: int = 64,
            id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The cluster of every vector: ``id_col``, ``cluster``, squared
    ``distance`` to its centroid, ``cluster_inertia`` and ``inertia`` (that
    distance summed over the cluster and over all) and ``centroid``.

    Components are taken as ``floor(scale * x)``. The ``k`` rows that come first
    by ``first`` are the first centroids. Each round moves every centroid to the
    floor of its vectors' mean; one without vectors stays. Equal distances go to
    the smaller number, equal ``first`` to the smaller id, then vector.

    Rows without exactly ``width`` components, or with one that is null or not
    finite, take no part, nor do rows without an id; fewer than ``k`` rows make
    fewer clusters, and no rows an empty result. Repeated rows count each.
    Scaled components must stay below 2**27, or squares no longer fit.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    result = f"{id_col} bigint, cluster int, distance bigint"
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), quantised(F.col(vector_col), scale).alias("v"), first.alias("first")
    ).where(F.col("id").isNotNull() & (F.size("v") == width)).checkpoint()
    centroids = np.array([r.v for r in rows.orderBy("first", "id", "v").limit(k).collect()], np.int64).reshape(-1, width)
    blocks = curve_blocks(rows.select("id", "v"), width, block_rows)
    for _ in range(rounds if len(centroids) else 0):
        for n, (size, total) in cluster_sums(blocks, centroids).items():
            centroids[n] = [x // size for x in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, clusters, distances in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(clusters.astype(np.int32)), pa.array(distances)], [id_col, "cluster", "distance"])

    placed = blocks.mapInArrow(assign, result).checkpoint()
    spread = {r.cluster: r.total for r in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = spark.createDataFrame(
        [(n, spread[n], sum(spread.values()), centroids[n].tolist()) for n in sorted(spread)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )  # k rows at most
    return placed.join(F.broadcast(clusters), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
