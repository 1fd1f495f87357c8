"""Shards that each hold every source in proportion.

Rows of a source are shuffled by a seeded hash and given their fractional rank, the share
of the source that comes before them. Each source shifts its ranks by a part of one row that
its name decides, so the rows of many small sources spread out as well. Sorting all rows by
that number interleaves the sources evenly, so any stretch of the order holds the same
mixture; the order is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklift.llm.ranks import hash_bucket, with_running

_BUCKETS = 4096


def shard_documents(docs: DataFrame, source: Column, key: list[Column], shards: int = 8, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard.

    Shard sizes differ by at most one row, and slots have no gaps. ``key`` should tell rows
    apart; rows alike in it are interchangeable. A null source is a source of its own.
    Columns named ``shard`` or ``slot`` are replaced; all others are kept.
    """
    rows = docs.drop("shard", "slot").withColumns({"_source": source, "_order": F.xxhash64(F.lit(seed), *key)})
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_of")).withColumnRenamed("_source", "_name")
    total = sizes.agg(F.sum("_of").alias("_total"))
    ranked = with_running(rows, ["_source"], hash_bucket(F.col("_order")), [F.col("_order")], _rank=F.lit(1))
    shift = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("shift"), F.col("_source")), 11) / F.lit(2.0 ** 53)
    ranked = ranked.join(sizes, F.col("_source").eqNullSafe(F.col("_name"))).withColumn(
        "_place", (F.col("_rank") + shift) / F.col("_of"))
    placed = with_running(ranked, [], F.floor(F.col("_place") * _BUCKETS), [F.col("_place"), F.col("_source"), F.col("_order")],
                          _at=F.lit(1))
    n = F.lit(int(total.first()[0] or 0))
    shard = F.expr(f"(_at * {shards}) div greatest({int(shards and 1)}, _n)")
    return (placed.withColumn("_n", n).withColumn("shard", shard.cast("int"))
            .withColumn("slot", F.expr(f"_at - (shard * _n + {shards - 1}) div {shards}"))
            .drop("_source", "_order", "_name", "_of", "_rank", "_place", "_at", "_n"))
