"""Statistics of any dataset: one value per series and period, whatever dimensions a series has.

A series is told by its whole key, written as `id=value` pairs in order of the ids and joined by `&`. Periods stay text, so
quarters and months are kept like years. The parsed series are meant to be stored and read twice, for values and for rejects.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.config import SDMX_DIMENSIONS
from obslake.operators import xmlseries as X
from obslake.operators.latest import keep_first
from obslake.plans import sdmx

OBSERVATION_SCHEMA = "dataset string, dimensions string, period string, value double"


def parsed_series(payloads: DataFrame) -> DataFrame:
    """Every series of the landed responses with its key and observations; a response that is no document gives one row
    without a series."""
    docs = sdmx.documents(payloads)
    elements = docs.select("request_id", "dataset", "fetched_at", "ok", F.posexplode_outer(X.series_elements(F.col("xml"))).alias("series_index", "element"))
    parsed = elements.select("request_id", "dataset", "fetched_at", "ok", "series_index", X.parse_series(F.col("element")).alias("s"))
    series = parsed.select(
        "request_id", "dataset", "fetched_at", "ok", "series_index", X.key_map(F.col("s.SeriesKey.Value")).alias("series_key"), F.col("s.Obs").alias("obs")
    )
    return series.where(~F.col("ok") | F.col("series_index").isNotNull())


def _values(series: DataFrame) -> DataFrame:
    """Each observation that has both a period and a value, in a series with a key."""
    rows = series.where(F.col("ok") & (F.size("series_key") > 0)).select(
        "request_id", "dataset", "fetched_at", "series_index", "series_key", F.posexplode("obs").alias("obs_index", "o")
    )
    text = F.col("o.ObsValue._value")
    return rows.select(
        *rows.columns[:-1],
        F.col("o.ObsDimension._value").alias("period"),
        text.alias("text"),
        F.when(text.rlike(sdmx.NUMBER), text.try_cast("double")).alias("value"),
    ).where(F.col("period").isNotNull() & F.col("text").isNotNull())


def _asked(filters: Mapping[str, Sequence[str]]) -> Column:
    """Whether an observation matches every filter that lists something; a series without the dimension does not."""
    keep = F.lit(True)
    for name, values in filters.items():
        if values:
            value = F.col("period") if name == "time" else F.try_element_at("series_key", F.lit(name))
            keep = keep & F.coalesce(value.isin(list(values)), F.lit(False))
    return keep


def observations(series: DataFrame, filters: Mapping[str, Sequence[str]]) -> DataFrame:
    """One value per dataset, series and period, with the response and place it comes from: the latest response wins, and in a
    response the later observation."""
    pairs = F.array_sort(F.map_entries("series_key"))
    dimensions = F.array_join(F.transform(pairs, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))), "&")
    good = _values(series).where(F.col("value").isNotNull() & _asked(filters)).withColumn("dimensions", dimensions)
    latest = keep_first(good, ["dataset", "dimensions", "period"], sdmx.obs_order())
    return latest.select("dataset", "dimensions", "period", "value", "series_key", *sdmx.SOURCE_COLUMNS)


def rejects(series: DataFrame) -> DataFrame:
    """What cannot become an observation: responses that are no document, series without a key, values that are no number."""
    whole = series.where(~F.col("ok") | (F.size("series_key") == 0)).select(
        "request_id",
        F.when(F.col("ok"), "no_key").otherwise("not_xml").alias("reason"),
        "series_index",
        F.lit(None).cast("int").alias("obs_index"),
        F.lit(None).cast("string").alias("raw"),
    )
    values = _values(series).where(F.col("value").isNull())
    bad = values.select("request_id", F.lit("bad_value").alias("reason"), "series_index", "obs_index", F.col("text").alias("raw"))
    return whole.unionByName(bad).distinct()


def as_population(stored: DataFrame) -> DataFrame:
    """Observations in the columns of the population table: the latest value of each of its keys per year."""
    year = F.when(F.col("period").rlike("^[0-9]+$"), F.col("period").try_cast("int"))
    dimensions = [F.try_element_at("series_key", F.lit(d)).alias(d) for d in SDMX_DIMENSIONS]
    rows = stored.select(*dimensions, year.alias("year"), "value", *sdmx.SOURCE_COLUMNS).where(F.col("year").isNotNull())
    return keep_first(rows, [*SDMX_DIMENSIONS, "year"], sdmx.obs_order()).select(*sdmx.OBS_COLUMNS)
