"""Keeping rows by a flag computed from an expensive expression.

`df.where(flag)` lets the optimizer inline the flag's definition into a
filter pushed towards the scan, so an expensive parse (`from_json`,
`from_xml`) would run twice per row: once in that filter and once in the
projection that keeps the parsed columns, and below any repartition meant
to spread the parse. Gating through a generator keeps the flag where it is
computed, so the parse runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, flag: Column) -> DataFrame:
    """Rows of `df` where `flag` is true, without a pushable filter."""
    gate = F.explode(F.when(flag, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    return df.select("*", gate.alias("_kept")).drop("_kept")
