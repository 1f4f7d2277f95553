"""Request tables: what to fetch, built from sites and specifications.

A specification row (one per dataset) holds the endpoint and the filters.
The filter lists are small, bounded configuration; they are unnested next to
the data rather than cross joined, so each site row fans out to its years
inside its own task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.config import (
    DAILY_NAMES,
    DEFAULT_LATITUDE,
    DEFAULT_LONGITUDE,
    DEFAULT_TIMEZONE,
    HOURLY_NAMES,
    SDMX_AGENCY,
    SDMX_DATASET,
    SDMX_FILTER_PARAMS,
    SDMX_VERSION,
    WEATHER_ARCHIVE,
    WEATHER_FORECAST,
)
from obslake.functions.timeparse import strict_date
from obslake.functions.url import query_param
from obslake.operators.unnest import array_length
from obslake.plans import weather as W

BACKFILL_COLUMNS = (
    "site_id",
    "year",
    "request_id",
    "dataset",
    "chunk",
    "latitude",
    "longitude",
    "timezone",
    "start_date",
    "end_date",
)


def spec_filter(specs: DataFrame, dataset: str, name: str) -> list[str]:
    """One filter list of a dataset's specification (configuration, a few
    values)."""
    row = specs.where(F.col("dataset") == dataset).select(F.col("filters").getItem(name).alias("v")).first()
    if row is None:
        raise ValueError(f"no specification for dataset {dataset!r}")
    return list(row["v"] or [])


def stable_id(prefix: str, *cols: Column) -> Column:
    """A request id that depends only on the given values."""
    return F.concat(
        F.lit(prefix), F.substring(F.sha2(F.concat_ws("|", *[c.cast("string") for c in cols]), 256), 1, 24)
    )


def weather_backfill_requests(sites: DataFrame, specs: DataFrame, as_of: dt.date) -> DataFrame:
    """One archive date range per site and specified year, up to `as_of`."""
    years = sorted({int(y) for y in spec_filter(specs, WEATHER_ARCHIVE, "time")})
    as_of_col = F.lit(as_of).cast("date")
    fanned = sites.select(
        "site_id",
        F.coalesce(F.col("latitude"), F.lit(DEFAULT_LATITUDE)).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(DEFAULT_LONGITUDE)).alias("longitude"),
        F.coalesce(F.col("timezone"), F.lit(DEFAULT_TIMEZONE)).alias("timezone"),
        F.explode(F.array(*[F.lit(y) for y in years]).cast("array<int>")).alias("year"),
    )
    start = F.make_date(F.col("year"), F.lit(1), F.lit(1))
    end = F.least(F.make_date(F.col("year"), F.lit(12), F.lit(31)), as_of_col)
    ranged = fanned.where(start <= as_of_col).select("*", start.alias("start_date"), end.alias("end_date"))
    return ranged.select(
        "site_id",
        "year",
        stable_id("wa-", F.col("site_id"), F.col("year"), F.col("start_date"), F.col("end_date")).alias(
            "request_id"
        ),
        F.lit(WEATHER_ARCHIVE).alias("dataset"),
        F.col("year").cast("string").alias("chunk"),
        "latitude",
        "longitude",
        "timezone",
        "start_date",
        "end_date",
    )


def weather_forecast_requests(sites: DataFrame, specs: DataFrame) -> DataFrame:
    """One forecast request per site."""
    days = int(spec_filter(specs, WEATHER_FORECAST, "forecast_days")[0])
    return sites.select(
        "site_id",
        stable_id("wf-", F.col("site_id")).alias("request_id"),
        F.lit(WEATHER_FORECAST).alias("dataset"),
        F.coalesce(F.col("latitude"), F.lit(DEFAULT_LATITUDE)).alias("latitude"),
        F.coalesce(F.col("longitude"), F.lit(DEFAULT_LONGITUDE)).alias("longitude"),
        F.col("timezone"),
        F.lit(days).alias("forecast_days"),
    )


def issued_on(requests: DataFrame, day: dt.date) -> DataFrame:
    """Forecast requests as they are sent on one day: that day is their chunk and part of their id, so each issue of a
    forecast is landed beside the earlier ones."""
    chunk = F.lit(day.isoformat())
    return requests.withColumns({"request_id": stable_id("wf-", F.col("request_id"), chunk), "chunk": chunk})


def _encode(c: Column) -> Column:
    return F.url_encode(c)


def weather_request_urls(requests: DataFrame, specs: DataFrame) -> DataFrame:
    """Request URLs of archive or forecast rows: coordinates, zone, dates (or
    forecast days) and the measure lists."""
    base = specs.select("dataset", "base_url")
    daily = ",".join(DAILY_NAMES)
    hourly = ",".join(HOURLY_NAMES)
    cols = set(requests.columns)
    dated = "start_date" in cols
    parts = [
        F.lit("latitude="),
        F.col("latitude").cast("string"),
        F.lit("&longitude="),
        F.col("longitude").cast("string"),
    ]
    if dated:
        parts += [F.lit("&start_date="), F.col("start_date").cast("string"), F.lit("&end_date="), F.col("end_date").cast("string")]
    else:
        parts += [F.lit("&forecast_days="), F.col("forecast_days").cast("string")]
    tz = F.when(F.col("timezone").isNotNull(), F.concat(F.lit("&timezone="), _encode(F.col("timezone")))).otherwise(F.lit(""))
    query = F.concat(*parts, tz, F.lit(f"&daily={daily}&hourly={hourly}"))
    return requests.join(base, "dataset", "left").withColumn(
        "url", F.concat(F.col("base_url"), F.lit("?"), query)
    ).drop("base_url")


def sdmx_requests(specs: DataFrame) -> DataFrame:
    """Requests of the demographic dataset, on the dimensions that its indicators need."""
    known = [name for name, _ in SDMX_FILTER_PARAMS] + ["geo"]
    spec = specs.where(F.col("dataset") == SDMX_DATASET)
    return statistics_requests(spec.withColumn("filters", F.map_filter("filters", lambda k, _: k.isin(known))))


def statistics_requests(specs: DataFrame, agency: str = SDMX_AGENCY, version: str = SDMX_VERSION) -> DataFrame:
    """Statistics requests of every dataset in `specs`: one per value of the area filter (one `all`
    request when the area filter is empty), each carrying every other
    non-empty filter as a `c[dim]` parameter."""
    spec = specs
    filters = F.coalesce("filters", F.create_map().cast("map<string,array<string>>"))
    endpoint = F.concat(F.col("base_url"), F.lit(f"/{agency}/"), F.col("dataset"), F.lit(f"/{version}/*.*.*.*"))
    sent = F.map_filter(filters, lambda k, v: (k != "geo") & (array_length(v) > 0))
    named = F.transform_keys(sent, lambda k, _: F.concat(F.lit("c["), F.when(k == "time", "TIME_PERIOD").otherwise(k), F.lit("]")))
    fixed = [F.create_map(F.lit("compress"), F.lit("true")), F.transform_values(named, lambda _, v: F.array_join(v, ","))]
    geo = filters.getItem("geo")
    has_geo = array_length(geo) > 0
    rows = spec.select(
        "dataset",
        endpoint.alias("endpoint"),
        F.map_concat(*fixed).alias("base_params"),
        F.explode(F.when(has_geo, geo).otherwise(F.array(F.lit(None).cast("string")))).alias("geo"),
    )
    params = F.when(
        F.col("geo").isNotNull(),
        F.map_concat(F.col("base_params"), F.map_from_arrays(F.array(F.lit("c[geo]")), F.array(F.col("geo")))),
    ).otherwise(F.col("base_params"))
    with_params = rows.select(
        "dataset",
        F.coalesce(F.col("geo"), F.lit("all")).alias("chunk"),
        "endpoint",
        params.alias("params"),
    )
    query = F.array_join(
        F.transform(
            F.array_sort(F.map_entries("params")),
            lambda e: F.concat(F.url_encode(e["key"]), F.lit("="), F.url_encode(e["value"])),
        ),
        "&",
    )
    return with_params.select(
        stable_id("sd-", F.col("dataset"), F.col("chunk")).alias("request_id"),
        "dataset",
        "chunk",
        "endpoint",
        "params",
        F.concat(F.col("endpoint"), F.lit("?"), query).alias("url"),
    )


def missing_backfill_requests(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Archive requests not yet landed successfully.

    A request is landed by a valid archive document of the same chunk whose
    URL asks for the same coordinates (compared as numbers) and ends on or
    after the request's end date. Landed documents are reduced to their
    latest end date per (chunk, coordinates) before the anti join.
    """
    landed = (
        W.valid_documents(payloads, WEATHER_ARCHIVE)
        .select(
            "chunk",
            query_param(F.col("url"), "latitude").try_cast("double").alias("latitude"),
            query_param(F.col("url"), "longitude").try_cast("double").alias("longitude"),
            strict_date(query_param(F.col("url"), "end_date")).alias("landed_end"),
        )
        .groupBy("chunk", "latitude", "longitude")
        .agg(F.max("landed_end").alias("landed_end"))
    )
    r = requests.alias("r")
    lnd = landed.alias("l")
    cond = (
        (F.col("r.chunk") == F.col("l.chunk"))
        & (F.col("r.latitude") == F.col("l.latitude"))
        & (F.col("r.longitude") == F.col("l.longitude"))
        & (F.col("l.landed_end") >= F.col("r.end_date"))
    )
    return r.join(lnd, cond, "left_anti").select(*BACKFILL_COLUMNS)
