"""Refresh and merge jobs that write the silver and gold layers.

A refresh rebuilds every table of one dataset from its landed bronze and
reports row counts. Each table is written whole, so a refresh stopped
midway is completed by running it again; it first stops, before writing
anything, when the fetches of this run left an unresolved failure.

Merges (upserts) fold newly landed responses into existing tables and give
the same rows as a full rebuild: stored facts and observations keep the
response each value came from, and the latest fetch wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.config import DAILY_MEASURES, HOURLY_MEASURES, LOC, LOC_TYPES, SDMX_DATASET, SDMX_DIMENSIONS, WEATHER_ARCHIVE
from obslake.operators.latest import keep_first
from obslake.plans import climate, demographics, hourly, quality, sdmx
from obslake.plans import weather as W
from obslake.sources import storage


FACTS = ("weather_daily_fact", "weather_hourly_fact")
SILVER_TABLES = ("location_dimension", "date_dimension", "datetime_dimension", *FACTS, "weather_rejects")
#: Gold weather tables and the fact that each is computed from.
GOLD_SOURCES = {
    "climate_trends_monthly": "weather_daily_fact",
    "climate_trends_yearly": "weather_daily_fact",
    "hourly_patterns_monthly": "weather_hourly_fact",
    "hour_of_day_profile": "weather_hourly_fact",
}
GOLD = {
    "climate_trends_monthly": climate.climate_trends_monthly,
    "climate_trends_yearly": climate.climate_trends_yearly,
    "hourly_patterns_monthly": hourly.hourly_patterns_monthly,
    "hour_of_day_profile": hourly.hour_of_day_profile,
}


class RefreshStopped(RuntimeError):
    """A refresh found fetch failures of its run that no later fetch fixed; `failures` holds all of them."""

    def __init__(self, message: str, failures: DataFrame | None = None):
        super().__init__(message)
        self.failures = failures


def dataset_spec(specs: DataFrame, dataset: str) -> dict:
    """The specification of one dataset: filters and storage paths."""
    row = specs.where(F.col("dataset") == dataset).first()
    if row is None:
        raise ValueError(f"no specification for dataset {dataset!r}")
    return row.asDict()


def check_fetches(staged: DataFrame | None, history: DataFrame | None, source: str) -> None:
    """Raise RefreshStopped when a failed request of `staged` has no later
    successful fetch of the same URL in `staged` or `history`."""
    if staged is None:
        return
    cols = list(quality.FETCH_COLUMNS)
    fetches = staged.select(*cols)
    if history is not None:
        fetches = fetches.unionByName(history.select(*cols))
    args = {"weather_payloads": None, "sdmx_payloads": None}
    args["weather_payloads" if source == "weather" else "sdmx_payloads"] = fetches
    outcome = quality.fetch_outcome_check(args["weather_payloads"], args["sdmx_payloads"])
    ours = outcome.join(staged.select("request_id").distinct(), "request_id", "left_semi")
    unresolved = ours.where(~F.col("resolved"))
    if count := unresolved.count():
        first = unresolved.orderBy("request_id").first()
        raise RefreshStopped(f"{count} unresolved fetch failures of this run, such as {first['request_id']} ({first['error']})", unresolved)


def _count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def weather_paths(specs: DataFrame, lake_root: str) -> dict[str, str]:
    """Where each weather table of the silver and gold layers lies."""
    spec = dataset_spec(specs, WEATHER_ARCHIVE)
    silver, gold = (storage.resolve(lake_root, spec[f"{layer}_path"]) for layer in ("silver", "gold"))
    return {name: f"{silver}/{name}" for name in SILVER_TABLES} | {name: f"{gold}/{name}" for name in GOLD}


def stored_gold(spark: SparkSession, specs: DataFrame, lake_root: str, name: str) -> DataFrame:
    """A gold weather table as written under `lake_root`."""
    paths, source = weather_paths(specs, lake_root), GOLD_SOURCES[name]
    fact = storage.read(spark, paths[source], daily_fact_schema() if source == "weather_daily_fact" else hourly_fact_schema())
    return storage.read(spark, paths[name], GOLD[name](fact).schema)


def stored_key_integrity(spark: SparkSession, specs: DataFrame, lake_root: str) -> DataFrame:
    """Star-schema checks of the weather tables that a refresh wrote under `lake_root`."""
    paths = weather_paths(specs, lake_root)
    dimensions = [spark.read.parquet(paths[f"{name}_dimension"]) for name in ("location", "date", "datetime")]
    daily = storage.read(spark, paths["weather_daily_fact"], daily_fact_schema())
    return quality.fact_key_integrity(*dimensions, daily, storage.read(spark, paths["weather_hourly_fact"], hourly_fact_schema()))


def weather_refresh(
    spark: SparkSession,
    bronze: DataFrame,
    specs: DataFrame,
    lake_root: str,
    staged: DataFrame | None = None,
    gold_partition_by: tuple[str, ...] = ("location_id",),
) -> DataFrame:
    """Write the weather star schema, rejects and gold tables from landed
    bronze; return one row count per table written."""
    check_fetches(staged, bronze, "weather")
    paths = weather_paths(specs, lake_root)
    with storage.scratch(spark, f"{lake_root.rstrip('/')}/parsed") as folder:
        # Parse every landed response once for all silver tables.
        staged = storage.kept(W.staged_documents(W.parsed_payloads(bronze)), folder, **storage.DOCUMENTS)
        locations = W.location_dimension_from(staged)
        storage.write_table(locations, paths["location_dimension"])
        written = spark.read.parquet(paths["location_dimension"])
        if written.count() != written.select("location_id").distinct().count():
            raise RefreshStopped("location_id is not unique")
        storage.write_table(W.staged_daily_fact(staged), paths["weather_daily_fact"], ("year", "month"))
        storage.write_table(W.staged_hourly_fact(staged), paths["weather_hourly_fact"], ("year", "month"))
        storage.write_table(W.staged_rejects(staged), paths["weather_rejects"])

    daily = storage.read(spark, paths["weather_daily_fact"], daily_fact_schema())
    hourly_fact = storage.read(spark, paths["weather_hourly_fact"], hourly_fact_schema())
    storage.write_table(W.date_dimension(daily), paths["date_dimension"])
    storage.write_table(W.datetime_dimension(hourly_fact), paths["datetime_dimension"])

    broken = stored_key_integrity(spark, specs, lake_root).where(F.col("violations") > 0).collect()
    if broken:
        raise RefreshStopped("star schema checks failed: " + ", ".join(f"{r[0]}={r[1]}" for r in broken))

    counts = {name: _count(spark, paths[name]) for name in SILVER_TABLES if name not in FACTS}
    counts |= {"weather_daily_fact": daily.count(), "weather_hourly_fact": hourly_fact.count()}
    for name, source in GOLD_SOURCES.items():
        table = GOLD[name](daily if source == "weather_daily_fact" else hourly_fact)
        storage.write_table(table, paths[name], gold_partition_by)
        counts[name] = storage.read(spark, paths[name], table.schema).count()
    return _report(spark, [(name, counts[name]) for name in paths])


def demographics_refresh(
    spark: SparkSession,
    bronze: DataFrame,
    specs: DataFrame,
    lake_root: str,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Write the observation table, its rejects and the indicator table from
    landed statistics bronze; return one row count per table written."""
    check_fetches(staged, bronze, "sdmx")
    spec = dataset_spec(specs, SDMX_DATASET)
    silver = storage.resolve(lake_root, spec["silver_path"])
    gold = storage.resolve(lake_root, spec["gold_path"])
    paths = {
        "population_observations": f"{silver}/population_structure",
        "sdmx_rejects": f"{silver}/sdmx_rejects",
        "demographic_indicators": f"{gold}/demographic_indicators",
    }
    filters = dict(spec["filters"] or {})
    storage.write_table(sdmx.population_observations(bronze, filters), paths["population_observations"])
    storage.write_table(sdmx.sdmx_rejects(bronze), paths["sdmx_rejects"])
    observations = spark.read.parquet(paths["population_observations"])
    storage.write_table(demographics.demographic_indicators(observations), paths["demographic_indicators"])
    return _report(spark, [(name, _count(spark, path)) for name, path in paths.items()])


def _fact_schema(time: list[tuple[str, T.DataType]], measures: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    """A stored fact: its columns, the winning response, and the year/month partition columns."""
    source = [("source_request_id", T.StringType()), ("source_fetched_at", T.TimestampNTZType())]
    months = [("year", T.IntegerType()), ("month", T.IntegerType())]
    location = [("location_id", T.LongType()), *((c, LOC_TYPES[c]) for c in LOC)]
    return T.StructType([T.StructField(*f) for f in (*location, *time, *measures, *source, *months)])


def daily_fact_schema() -> T.StructType:
    return _fact_schema([("date_id", T.LongType()), ("date", T.DateType())], DAILY_MEASURES)


def hourly_fact_schema() -> T.StructType:
    return _fact_schema([("datetime_id", T.LongType()), ("datetime", T.TimestampNTZType())], HOURLY_MEASURES)


def upsert_daily_fact(
    spark: SparkSession, fact_path: str, location_path: str, new_payloads: DataFrame
) -> DataFrame:
    """Merge newly landed archive responses into a stored daily fact.

    Only the year-month partitions that the new rows touch are read and
    rewritten; within them the latest fetch wins per location and day. The
    location dimension gains the new locations; ids are hashes of the
    location tuple, so existing ids never change.
    """
    parsed = W.parsed_payloads(new_payloads, ("daily",))
    new_rows = W.merge_daily(W.daily_candidates_from(parsed), keep_source=True)
    schema = daily_fact_schema()
    columns = [f.name for f in schema.fields]
    new_rows = new_rows.select(*columns)
    storage.recover(spark, fact_path, ("year", "month"))
    if storage.exists(spark, fact_path):
        stored = spark.read.schema(schema).parquet(fact_path).select(*columns)
        touched = new_rows.select("year", "month").distinct()
        current = stored.join(touched, ["year", "month"], "left_semi")
        order = [F.col("source_fetched_at").desc(), F.col("source_request_id").desc()]
        new_rows = keep_first(current.unionByName(new_rows), [*LOC, "date"], order)
    storage.replace(spark, new_rows, fact_path, ("year", "month"))

    locations = W.location_dimension_from(parsed)
    storage.recover(spark, location_path)
    if storage.exists(spark, location_path):
        locations = spark.read.parquet(location_path).unionByName(locations).distinct()
    storage.replace(spark, locations, location_path)
    return spark.read.schema(schema).parquet(fact_path)


def observation_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(d, T.StringType()) for d in SDMX_DIMENSIONS]
        + [
            T.StructField("year", T.IntegerType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("fetched_at", T.TimestampNTZType()),
            T.StructField("request_id", T.StringType()),
            T.StructField("series_index", T.IntegerType()),
            T.StructField("obs_index", T.IntegerType()),
        ]
    )


def upsert_observations(
    spark: SparkSession, table_path: str, new_payloads: DataFrame, filters: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Merge newly landed statistics responses into a stored observation
    table (with source columns). The table is rewritten only when some key
    changes."""
    schema = observation_schema()
    columns = [f.name for f in schema.fields]
    storage.recover(spark, table_path)
    stored = spark.read.schema(schema).parquet(table_path).select(*columns)
    new_rows = sdmx.observations_with_source(new_payloads, filters).select(*columns)
    keys = [*SDMX_DIMENSIONS, "year"]
    merged = keep_first(stored.unionByName(new_rows), keys, sdmx.obs_order())
    new_ids = new_rows.select("request_id").distinct()
    changed = merged.join(new_ids, "request_id", "left_semi").limit(1).count() > 0
    if changed:
        storage.replace(spark, merged, table_path)
    return spark.read.schema(schema).parquet(table_path)
