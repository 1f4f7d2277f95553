"""Gold demographic tables over the population observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.config import INDICATOR_COLUMNS

INDICATORS = tuple(column for _, column in INDICATOR_COLUMNS)


def _pick() -> F.Column:
    """Order in which one of several values is taken: lowest unit, then
    frequency, then value (NaN above numbers)."""
    return F.struct(F.col("unit"), F.col("freq"), F.col("value"))


def demographic_indicators(observations: DataFrame) -> DataFrame:
    """One row per area and year, one column per documented indicator.

    A conditional minimum per indicator replaces a pivot: the columns are
    fixed, no job discovers pivot values, and each task reduces its rows
    before the shuffle. Among several units or frequencies the lowest unit,
    then frequency, then value wins (NaN sorts above numbers).
    """
    aggs = [
        F.min(F.when(F.col("indic_de") == code, _pick())).getField("value").alias(column)
        for code, column in INDICATOR_COLUMNS
    ]
    return observations.groupBy("geo", "year").agg(*aggs).select("geo", "year", *INDICATORS)


def indicator_year_over_year(indicators: DataFrame) -> DataFrame:
    """Change of each indicator against the same area's previous year."""
    w = Window.partitionBy("geo").orderBy("year")
    has_prev = F.lag("year").over(w) == F.col("year") - 1
    cols = []
    for column in INDICATORS:
        cols += [F.col(column), F.when(has_prev, F.col(column) - F.lag(column).over(w)).alias(f"delta_{column}")]
    return indicators.select("geo", "year", *cols)


def area_age_extremes(indicators: DataFrame) -> DataFrame:
    """Per year, the oldest and the youngest area by median age (ties: the
    smallest area code)."""
    v = F.col("median_age_total")
    rows = indicators.where(v.isNotNull() & ~F.isnan(v))
    per_year = rows.groupBy("year").agg(
        F.min(F.struct((-v).alias("k"), F.col("geo"), v.alias("v"))).alias("oldest"),
        F.min(F.struct(v.alias("k"), F.col("geo"), v.alias("v"))).alias("youngest"),
        F.count(F.lit(1)).alias("n_areas"),
    )
    out = per_year.select(
        "year",
        "n_areas",
        F.explode(
            F.array(
                F.struct(F.lit("oldest").alias("record"), F.col("oldest").alias("r")),
                F.struct(F.lit("youngest").alias("record"), F.col("youngest").alias("r")),
            )
        ).alias("x"),
    )
    return out.select(
        "year",
        F.col("x.record").alias("record"),
        F.col("x.r.geo").alias("geo"),
        F.col("x.r.v").alias("median_age_total"),
        "n_areas",
    )


def median_age_gender_gap(indicators: DataFrame) -> DataFrame:
    """Female minus male median age, and its change since the area's first
    such year."""
    rows = indicators.where(F.col("median_age_female").isNotNull() & F.col("median_age_male").isNotNull())
    gap = F.col("median_age_female") - F.col("median_age_male")
    first = F.min(F.struct(F.col("year"), gap.alias("g"))).over(Window.partitionBy("geo")).getField("g")
    return rows.select("geo", "year", gap.alias("gap"), (gap - first).alias("gap_change"))


def sdmx_unit_conflicts(observations: DataFrame) -> DataFrame:
    """Indicator values reported in more than one unit or frequency for the
    same area and year, with the pair the gold table takes."""
    g = observations.groupBy("geo", "indic_de", "year").agg(
        F.array_sort(F.collect_set("unit")).alias("units"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.min(_pick()).alias("chosen"),
    )
    return g.where(F.col("n_pairs") > 1).select(
        "geo",
        "indic_de",
        "year",
        "units",
        "n_pairs",
        F.col("chosen.unit").alias("chosen_unit"),
        F.col("chosen.freq").alias("chosen_freq"),
    )


def sdmx_series_catalog(observations: DataFrame) -> DataFrame:
    """Years covered, gaps and latest value of each series."""
    g = observations.groupBy("geo", "unit", "indic_de", "freq").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max(F.struct(F.col("year"), F.col("value"))).getField("value").alias("latest_value"),
    )
    return g.select(
        "geo",
        "unit",
        "indic_de",
        "freq",
        "n_years",
        "first_year",
        "last_year",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("int").alias("missing_years"),
        "latest_value",
    )
