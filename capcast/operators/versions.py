"""Keep the latest delivered version of each key.

Feeds re-deliver rows and restate values with a later arrival time. The
latest version per key is found with a `max_by` aggregate rather than a
ranking window: the aggregate combines on the map side, so each task ships at
most one row per key to the shuffle, and a hot key costs no more than a cold
one after the partial step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` value(s).

    `order` may name several columns, compared left to right. Rows tied on
    every order column must be identical (the feeds promise this), so any of
    them may be returned. Columns keep their names, types and order.
    """
    order = [order] if isinstance(order, str) else list(order)
    rank = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    # one aggregate per column, so that Catalyst drops those nobody reads, down to the scan
    picked = [F.max_by(c, rank).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*picked).select(*df.columns) if picked else df.select(*keys).distinct()


def distinct_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct value of `keys` (rows equal on them are copies)."""
    rest = [c for c in df.columns if c not in keys]
    agg = [F.any_value(c).alias(c) for c in rest]
    out = df.groupBy(*keys).agg(*agg) if agg else df.select(*keys).distinct()
    return out.select(*df.columns)
