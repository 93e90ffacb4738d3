"""Join helpers: size-checked broadcast and an as-of join without pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast `df` only when a count proves it small; otherwise leave the
    join to a shuffle. Meant for lookup tables whose size follows the calendar
    (months, vintages), not the data volume."""
    return F.broadcast(df) if df.count() <= max_rows else df


def asof_fill(left: DataFrame, right: DataFrame, keys: Sequence[str], left_on: str, right_on: str,
              value: str, name: str) -> DataFrame:
    """For each left row, the `value` of the latest right row of the same key
    whose `right_on` is on or before the left row's `left_on`.

    The right side must hold at most one row per (keys, right_on). Both sides
    are unioned into one stream per key and the value is carried forward with
    `last(ignorenulls)`: a single shuffle on `keys`, no pairwise expansion, and
    the per-key work is linear in its rows.
    """
    tagged_left = left.withColumn("_at", F.col(left_on)).withColumn("_kind", F.lit(1))
    tagged_right = right.select(*keys, F.col(right_on).alias("_at"), F.col(value).alias("_val"),
                                F.lit(0).alias("_kind"))
    both = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    w = (Window.partitionBy(*keys).orderBy("_at", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = both.withColumn(name, F.last("_val", ignorenulls=True).over(w))
    return out.where(F.col("_kind") == 1).drop("_at", "_kind", "_val")
