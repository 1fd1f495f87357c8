"""Dense numbering in key order without funnelling the rows through one task.

A global ``row_number()`` window has no partitioning key, so Spark moves every row into
a single partition to number it. Here the rows are range-partitioned and sorted once;
``monotonically_increasing_id`` then encodes each row's partition (upper bits) and its
position in that partition (lower 33 bits). Only one row per partition, its count,
crosses to a cumulative sum; the resulting offset table is bounded by the partition
count, so joining it back is a broadcast of proven size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_POSITION_BITS = 33


def number_in_order(df: DataFrame, key: str, first: int, path: str, name: str = "n") -> DataFrame:
    """``df`` plus ``name``: ``first``, ``first + 1``, ... in ascending ``key`` order.

    Ties get consecutive numbers in an unspecified order. The sorted rows with their
    partition positions are stored at ``path`` first, so that counting and numbering
    read the same partitions even if a lost executor forces a recomputation.
    """
    mono = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(key).sortWithinPartitions(key).select(
        "*", F.shiftright(mono, _POSITION_BITS).alias("__part"),
        mono.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("__pos"))
    ordered.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.parquet(path)
    counts = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__count"))
    before = F.sum("__count").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("__part", F.coalesce(before, F.lit(0)).alias("__offset"))
    numbered = stored.join(F.broadcast(offsets), "__part")
    return numbered.select(
        *[c for c in df.columns],
        (F.lit(first) + F.col("__offset") + F.col("__pos")).cast("bigint").alias(name))
