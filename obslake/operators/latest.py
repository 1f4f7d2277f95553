"""Latest-wins selection: keep one row per key, chosen by an ordering.

Planned as a top-1 window, which Spark runs as a WindowGroupLimit: rows are
trimmed to the per-key winner before and after the shuffle on the key.
Grouping keys compare nulls as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per `keys`: the first in `order`."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_fetch_order() -> list[Column]:
    """Latest fetched_at first, then the greatest request_id."""
    return [F.col("fetched_at").desc(), F.col("request_id").desc()]
