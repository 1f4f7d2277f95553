"""Stable surrogate keys.

Keys are computed from the natural key alone, so they agree across tables,
runs, partitionings and inputs, and a fact never needs a join to get them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from obslake.config import LOC


def fold_negative_zero(c: Column) -> Column:
    """-0.0 + 0.0 is 0.0, so both zeros group and hash alike."""
    return c + F.lit(0.0)


def normalized_loc(prefix: str | None = None) -> list[Column]:
    """The LOC columns with doubles folded, named as LOC."""
    out = []
    for name in LOC:
        c = F.col(f"{prefix}.{name}" if prefix else name)
        if name in ("latitude", "longitude", "elevation"):
            c = fold_negative_zero(c)
        out.append(c.alias(name))
    return out


def location_id(cols: Sequence[str] = LOC) -> Column:
    """64-bit hash of the location tuple.

    xxhash64 skips null inputs, so (1.0, null) and (null, 1.0) would hash
    alike; a null-mask column keeps such tuples apart.
    """
    mask = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.xxhash64(mask, *[F.col(c) for c in cols])


def date_id(d: Column) -> Column:
    """yyyyMMdd as bigint."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def datetime_id(ts: Column) -> Column:
    """yyyyMMddHH as bigint."""
    return (
        F.year(ts).cast("bigint") * 1000000
        + F.month(ts) * 10000
        + F.dayofmonth(ts) * 100
        + F.hour(ts)
    ).cast("bigint")
