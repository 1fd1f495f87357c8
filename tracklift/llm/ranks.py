"""Positions and running totals over huge groups, without sorting a group in one task.

Rows are first totalled per group and bucket, where buckets follow the wanted order. A
running sum over these few totals gives what stands before each bucket; the rows of a
bucket are then numbered among themselves. A group of any size is thus spread over as
many tasks as it has buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklift.plans.workspace import checkpoint_dir

BUCKET_BITS = 12


def hash_bucket(h: Column) -> Column:
    """Bucket of a 64-bit hash that keeps the order of the hashes."""
    return F.shiftright(h, 64 - BUCKET_BITS)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder on the cluster's shared storage, and read back.

    Later steps only read it, and losing an executor loses none of it.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running(df: DataFrame, group: list[str], bucket: Column, order: list[Column],
                 **totals: Column) -> DataFrame:
    """Add, for each named value, its sum over the group's rows that come before the row.

    ``group`` columns may be null. ``bucket`` must not decrease along ``order``.
    """
    df = df.withColumns({"_bucket": bucket, **{f"_{k}": v for k, v in totals.items()}})
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("")) for g in group] + [F.col(g).isNull() for g in group]
    names = [f"_key{i}" for i in range(len(keys))]
    df = df.withColumns(dict(zip(names, keys)))
    sums = df.groupBy(*names, "_bucket").agg(*[F.sum(f"_{k}").alias(f"_sum_{k}") for k in totals])
    earlier = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*names, "_bucket", *[F.coalesce(F.sum(f"_sum_{k}").over(earlier), F.lit(0)).alias(f"_before_{k}") for k in totals])
    within = Window.partitionBy(*names, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(before, [*names, "_bucket"])
            .withColumns({k: F.col(f"_before_{k}") + F.coalesce(F.sum(f"_{k}").over(within), F.lit(0)) for k in totals})
            .drop(*names, "_bucket", *[f"_{k}" for k in totals], *[f"_before_{k}" for k in totals]))
