"""Places of rows in one sorted sequence, without sorting them in one task.

Rows are sorted in range partitions.  Each knows its place in its partition, and
the sizes of the partitions before it, one small row each, give the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from numbrew.sinks.storage import stored

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place below it.
_PART_BIT = 33


def numbered(rows: DataFrame, order: list[str], name: str = "pos") -> DataFrame:
    """``rows`` with their place from 1 in the order of the columns ``order``.

    Add columns to ``order`` that tell equal rows apart: rows equal in all of them
    lie in one partition.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
    placed = stored(placed, "ordered-rows").withColumn("__part", F.shiftright("__id", _PART_BIT))
    parts = placed.groupBy("__part").agg(F.count("*").alias("__rows"))
    before = parts.select("__part", (F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")).alias("__before"))
    place = F.col("__before") + F.col("__id").bitwiseAND(F.lit((1 << _PART_BIT) - 1)) + 1
    return placed.join(F.broadcast(before), "__part").select(*rows.columns, place.alias(name))
