"""Dense positions (0, 1, 2, ...) in sorted order without a single-task window.

A global ``row_number()`` over an unpartitioned window pulls every row into one
task. Instead the rows are range-partitioned on the sort key, numbered inside
each partition, and shifted by the sizes of the partitions before them; only
a table with one row per partition (and group) meets on the driver side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from giftrank.session import checkpoint_dir

POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def range_index(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                num_partitions: int | None = None, name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_cols`` order,
    counted within each combination of ``group_cols`` (or over all rows).

    Ties in ``order_cols`` get distinct positions, so pass a unique key for a
    repeatable result.
    """
    spark = df.sparkSession
    groups = list(group_cols or [])
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(parts, *(groups + order_cols))
        .sortWithinPartitions(*(groups + order_cols))
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), POSITION_BITS))
        # Positions depend on the physical layout; a reliable checkpoint pins it
        # so both passes below (and any recomputation) see the same numbering.
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(*(groups + ["_pid"])).agg(
        F.count("*").alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        ranged.join(F.broadcast(offsets.select(*(groups + ["_pid", "_offset", "_first"]))), groups + ["_pid"])
        .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_local", "_offset", "_first")
    )
