"""Joins against small dimension tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Bounds under which a lookup table is shipped whole to every task: rows, and bytes of
# its string values (the part of a row whose size is not fixed by the schema).
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def fits_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT,
                   byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``small`` has at most ``limit`` rows whose strings total at most
    ``byte_limit`` bytes; counted where the rows are."""
    strings = [f.name for f in small.schema.fields if isinstance(f.dataType, StringType)]
    size = sum((F.coalesce(F.octet_length(F.col(c)), F.lit(0)) for c in strings), F.lit(0))
    rows, byte_count = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return rows <= limit and byte_count <= byte_limit


def lookup_join(big: DataFrame, small: DataFrame, on: str, how: str = "left",
                limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` to a lookup table on one key column, broadcasting the table only
    when its size is proven small.

    Above the bound the join is left to the planner: a shuffle join, in which adaptive
    execution splits skewed keys, null ones included. ``big`` is read once either way.
    """
    return big.join(F.broadcast(small) if fits_broadcast(small, limit) else small, on, how)
