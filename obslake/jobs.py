"""Runnable jobs: each reads the landed tables in a folder and returns one
table as a DataFrame.

`tables_dir` holds one Parquet table per name (`weather_payloads`,
`weather_sites`, `sdmx_payloads`, `dataset_specs`). Every job derives its
result from those tables with Spark, so its work grows with them. Jobs that
write (landing, refresh, upserts, streams) live in `obslake.plans.pipelines`
and `obslake.streaming`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from obslake.config import SDMX_DATASET, WEATHER_ARCHIVE
from obslake.plans import climate, coverage, demographics, forecast, hourly, ingest, legacy, model, places, pipelines, quality, sdmx
from obslake.plans import weather as W
from obslake.sources import bronze, fetch, replay, storage, tables
from obslake.sources import requests as R
from obslake.sources.replay import Service

# Date up to which backfill requests are built when no other date is given:
# the last day of the latest year the archive specification covers.
DEFAULT_AS_OF = dt.date(2026, 12, 31)


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.weather_payloads(spark, tables_dir)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.weather_daily_fact(_payloads(spark, tables_dir))


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.weather_hourly_fact(_payloads(spark, tables_dir))


def _forecasts_and_readings(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All forecast hours, and the hourly fact of the months that their places have forecasts for."""
    forecasts = W.weather_forecast_hourly(payloads)
    return forecasts, W.weather_hourly_fact(payloads, forecast.covered(forecasts))


# Weather silver layer


def weather_document_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per valid weather response: location fields, array lengths and the measures each section carries."""
    return W.document_parse(_payloads(spark, tables_dir))


def weather_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather input that cannot enter the facts: invalid documents and bad array positions, each with a reason."""
    return W.weather_rejects(_payloads(spark, tables_dir))


def weather_daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily fact: one row per location and day from archive documents, 16 measures, the latest fetch winning."""
    return _daily(spark, tables_dir)


def weather_hourly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fact: one row per location and local hour from archive documents, 7 measures, the latest fetch winning."""
    return _hourly(spark, tables_dir)


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct location tuple of valid responses, with its stable hashed id."""
    return W.location_dimension(_payloads(spark, tables_dir))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates present in the daily fact, with calendar parts."""
    return W.date_dimension(_daily(spark, tables_dir))


def datetime_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local wall-clock hours present in the hourly fact, with calendar parts."""
    return W.datetime_dimension(_hourly(spark, tables_dir))


def weather_forecast_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hourly value of every valid forecast response, kept per issue with its lead day."""
    return W.weather_forecast_hourly(_payloads(spark, tables_dir))


# Gold and analysis over the daily fact


def climate_trends_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold climate metrics per location, year and month (means, totals, deviations; rounded)."""
    return climate.climate_trends_monthly(_daily(spark, tables_dir))


def climate_trends_yearly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold climate metrics per location and year over the year's days, with the hottest and coldest month."""
    return climate.climate_trends_yearly(_daily(spark, tables_dir))


def climate_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of the yearly mean temperature, rain and snow against the location's previous year."""
    return climate.climate_year_over_year(climate.climate_trends_yearly(_daily(spark, tables_dir)))


def calendar_month_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each calendar month, the warmest and the coldest location-year by monthly mean temperature."""
    return climate.calendar_month_records(_daily(spark, tables_dir))


def monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normals per location and calendar month over all years: mean temperature and precipitation, coverage."""
    return climate.monthly_climatology(_daily(spark, tables_dir))


def daily_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's mean temperature minus its location's normal for that calendar month."""
    return climate.daily_anomaly(_daily(spark, tables_dir))


def climate_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares slope of yearly mean temperature against year, per location."""
    return climate.climate_trend_slope(_daily(spark, tables_dir))


def daily_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage of the daily fact per location and year: days present, days missing, first missing day."""
    return climate.daily_gap_report(_daily(spark, tables_dir))


def diurnal_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and largest daily temperature range per location, year and month."""
    return climate.diurnal_temperature_range(_daily(spark, tables_dir))


def dry_spell_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive dry days per location and year, with its start and the dry-day count."""
    return climate.dry_spell_lengths(_daily(spark, tables_dir))


def approx_wet_day_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of precipitation on wet days per location and year."""
    return climate.approx_wet_day_percentiles(_daily(spark, tables_dir))


def heatwave_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every heatwave per location: runs of days above the location's 90th percentile for the calendar month."""
    return climate.heatwave_events(_daily(spark, tables_dir))


# Gold and analysis over the hourly fact


def hourly_patterns_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold mean temperature and humidity per location, year, month and hour of day."""
    return hourly.hourly_patterns_monthly(_hourly(spark, tables_dir))


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature, humidity and wind and total precipitation per location and hour of day, all years."""
    return hourly.hour_of_day_profile(_hourly(spark, tables_dir))


def hourly_to_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly fact rolled up to local days: hour count, temperature extremes and means, precipitation."""
    return hourly.hourly_to_daily_rollup(_hourly(spark, tables_dir))


def hourly_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local days of the hourly fact without all 24 hours, with the hours missing."""
    return hourly.hourly_gap_report(_hourly(spark, tables_dir))


def approx_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly temperature per location, year and month."""
    return hourly.approx_temperature_percentiles(_hourly(spark, tables_dir))


def hourly_gap_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wall-clock hour between a location's first and last reading, gaps filled linearly."""
    return hourly.hourly_gap_interpolation(_hourly(spark, tables_dir))


def daily_hourly_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's reported temperature extremes against the extremes of its hourly readings."""
    payloads = _payloads(spark, tables_dir)
    rollup = hourly.hourly_to_daily_rollup(W.weather_hourly_fact(payloads))
    return forecast.daily_hourly_reconciliation(W.weather_daily_fact(payloads), rollup)


# Forecasts


def forecast_latest_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each place and local hour, the values of the most recently issued forecast."""
    return forecast.forecast_latest_per_hour(W.weather_forecast_hourly(_payloads(spark, tables_dir)))


def forecast_vs_archive_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast skill by lead day: mean absolute error and bias against archived hours."""
    payloads = _payloads(spark, tables_dir)
    return forecast.forecast_vs_archive_error(*_forecasts_and_readings(payloads))


def forecast_calibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest forecast per place and hour, corrected by the place's own past error at the same lead day."""
    payloads = _payloads(spark, tables_dir)
    return forecast.forecast_calibrated(*_forecasts_and_readings(payloads))


# Quality reports


def fetch_outcome_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed fetch of either service, whether it may be retried and whether a later fetch fixed it."""
    return quality.fetch_outcome_check(_payloads(spark, tables_dir), tables.sdmx_payloads(spark, tables_dir))


def duplicate_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of site ids registered with the same coordinates and time zone."""
    return quality.duplicate_sites(tables.weather_sites(spark, tables_dir))


def location_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places that arrive as several locations because offset, abbreviation or elevation differ."""
    return quality.location_conflicts(_payloads(spark, tables_dir))


def measure_units_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit labels each weather measure arrives with, per section, to catch unit changes."""
    return quality.measure_units_check(_payloads(spark, tables_dir))


def overlapping_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-days carried by several archive responses, how many, the winner and whether values differ."""
    return quality.overlapping_fetches(_payloads(spark, tables_dir))


def weather_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location, day and measure whose value differs between archive responses, earliest and latest."""
    return quality.weather_revisions(_payloads(spark, tables_dir))


def site_location_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered site with the locations its archive responses produced."""
    return quality.site_location_map(tables.weather_sites(spark, tables_dir), _payloads(spark, tables_dir))


def fact_key_integrity(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Star-schema checks of the stored weather tables: grain uniqueness and key resolution, one violation count each.

    Without a lake to check, the tables are first written to a new one.
    """
    if lake_root is None:
        lake_root = storage.fresh_lake_root(spark)
        weather_refresh(spark, tables_dir, lake_root)
    return pipelines.stored_key_integrity(spark, tables.dataset_specs(spark, tables_dir), lake_root)


def station_coverage_by_source(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per site, the share of the specified dates and hours that archive and forecast responses hold."""
    sites, specs = tables.weather_sites(spark, tables_dir), tables.dataset_specs(spark, tables_dir)
    return coverage.station_coverage_by_source(sites, specs, _payloads(spark, tables_dir), as_of or _last_listed_day(specs))


def bronze_fact_audit(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every position of each archive response traced to the stored facts and rejects; fails when one is missing.

    Without a lake to check, the tables are first written to a new one.
    """
    if lake_root is None:
        lake_root = storage.fresh_lake_root(spark)
        weather_refresh(spark, tables_dir, lake_root)
    return coverage.bronze_fact_audit(spark, _payloads(spark, tables_dir), tables.dataset_specs(spark, tables_dir), lake_root)


# Requests


def weather_backfill_requests(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Archive requests: one date range per site and specified year, up to `as_of`."""
    return R.weather_backfill_requests(
        tables.weather_sites(spark, tables_dir), tables.dataset_specs(spark, tables_dir), as_of
    )


def weather_forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast requests: one per site."""
    return R.weather_forecast_requests(tables.weather_sites(spark, tables_dir), tables.dataset_specs(spark, tables_dir))


def sdmx_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics requests: one per value of the area filter, carrying the other filters."""
    return R.sdmx_requests(tables.dataset_specs(spark, tables_dir))


def missing_backfill_requests(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Archive requests not yet landed successfully, so a stopped backfill fetches only those."""
    return R.missing_backfill_requests(weather_backfill_requests(spark, tables_dir, as_of), _payloads(spark, tables_dir))


# Statistics


def _sdmx_filters(spark: SparkSession, tables_dir: str) -> dict[str, list[str]]:
    specs = tables.dataset_specs(spark, tables_dir)
    row = specs.where(specs.dataset == SDMX_DATASET).select("filters").first()
    return dict(row["filters"] or {}) if row is not None else {}


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sdmx.population_observations(tables.sdmx_payloads(spark, tables_dir), _sdmx_filters(spark, tables_dir))


def _indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demographics.demographic_indicators(_observations(spark, tables_dir))


def sdmx_payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed statistics body decoded to XML text, gzip detected by its leading bytes."""
    return sdmx.payload_decode(tables.sdmx_payloads(spark, tables_dir))


def sdmx_series_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series of every well-formed statistics document, with its key and observation count."""
    return sdmx.series_parse(tables.sdmx_payloads(spark, tables_dir))


def population_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver long table: one typed value per area, unit, indicator, frequency and year."""
    return _observations(spark, tables_dir)


def sdmx_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics input set aside: undecodable or malformed documents, keyless series, bad observations."""
    return sdmx.sdmx_rejects(tables.sdmx_payloads(spark, tables_dir))


def demographic_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold indicators: one row per area and year, one column per documented indicator."""
    return _indicators(spark, tables_dir)


def indicator_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each demographic indicator against the same area's previous year."""
    return demographics.indicator_year_over_year(_indicators(spark, tables_dir))


def area_age_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each year, the area with the oldest and the area with the youngest median age."""
    return demographics.area_age_extremes(_indicators(spark, tables_dir))


def median_age_gender_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Female minus male median age per area and year, and its change since the first year."""
    return demographics.median_age_gender_gap(_indicators(spark, tables_dir))


def sdmx_unit_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator values reported in several units or frequencies, and the pair the gold table takes."""
    return demographics.sdmx_unit_conflicts(_observations(spark, tables_dir))


def sdmx_series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years covered, gaps and latest value of each statistical series."""
    return demographics.sdmx_series_catalog(_observations(spark, tables_dir))


# Fetching, landing and refresh (these write under a fresh folder of the
# session's checkpoint location unless given a lake root)


def weather_archive_fetch(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Fetch the archive requests on executors with bounded retries: body, status, attempts, error."""
    specs = tables.dataset_specs(spark, tables_dir)
    reqs = R.weather_request_urls(weather_backfill_requests(spark, tables_dir, as_of), specs)
    return fetch.fetch(reqs, body_type="text")


def weather_forecast_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the forecast requests on executors: body, status, attempts, error."""
    specs = tables.dataset_specs(spark, tables_dir)
    reqs = R.weather_request_urls(weather_forecast_requests(spark, tables_dir), specs)
    return fetch.fetch(reqs, body_type="text")


def sdmx_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the statistics requests on executors: body bytes, status, attempts, error."""
    return fetch.fetch(sdmx_requests(spark, tables_dir), body_type="bytes", max_attempts=1, timeout=120.0)


def _raw_path(spark: SparkSession, tables_dir: str, dataset: str, lake_root: str) -> str:
    spec = tables.dataset_specs(spark, tables_dir).where(f"dataset = '{dataset}'").select("raw_path").first()
    return storage.resolve(lake_root, spec["raw_path"])


def weather_bronze_landing(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the staged weather responses (`weather_payloads`) in bronze."""
    root = lake_root or storage.fresh_lake_root(spark)
    path = _raw_path(spark, tables_dir, "weather_archive", root)
    return bronze.land(spark, _payloads(spark, tables_dir), path, tables.WEATHER_PAYLOADS)


def sdmx_bronze_landing(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the staged statistics responses (`sdmx_payloads`) in bronze."""
    root = lake_root or storage.fresh_lake_root(spark)
    path = _raw_path(spark, tables_dir, SDMX_DATASET, root)
    return bronze.land(spark, tables.sdmx_payloads(spark, tables_dir), path, tables.SDMX_PAYLOADS)


def weather_place_merge(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Yearly climate trends per geographic place, over the locations it was split into by seasonal offsets."""
    root = lake_root or storage.fresh_lake_root(spark)
    return places.weather_place_merge(spark, _payloads(spark, tables_dir), f"{root.rstrip('/')}/places")


def legacy_bronze_import(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Weather responses saved as Python mappings, converted to JSON documents and landed in bronze."""
    root = lake_root or storage.fresh_lake_root(spark)
    return legacy.legacy_import(spark, _payloads(spark, tables_dir), _raw_path(spark, tables_dir, WEATHER_ARCHIVE, root))


def weather_refresh(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild the weather silver and gold tables from landed bronze."""
    root = lake_root or storage.fresh_lake_root(spark)
    return pipelines.weather_refresh(spark, _payloads(spark, tables_dir), tables.dataset_specs(spark, tables_dir), root)


def demographics_refresh(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rebuild the statistics silver and gold tables from landed bronze."""
    root = lake_root or storage.fresh_lake_root(spark)
    return pipelines.demographics_refresh(
        spark, tables.sdmx_payloads(spark, tables_dir), tables.dataset_specs(spark, tables_dir), root
    )


def _last_listed_day(specs: DataFrame) -> dt.date:
    """31 December of the latest year that the archive specification lists."""
    return dt.date(max(int(y) for y in R.spec_filter(specs, WEATHER_ARCHIVE, "time")), 12, 31)


def weather_ingest(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, lake_root: str | None = None, service: Service | None = None
) -> DataFrame:
    """Request every site and archive year, land the answers and build the weather tables; returns the yearly trends.

    Stored responses (`weather_payloads`) answer unless a service is given, such as `ingest.remote()`.
    """
    sites, specs = tables.weather_sites(spark, tables_dir), tables.dataset_specs(spark, tables_dir)
    root, service = lake_root or storage.fresh_lake_root(spark), service or replay.weather(_payloads(spark, tables_dir))
    return ingest.weather_ingest(spark, sites, specs, root, as_of or _last_listed_day(specs), service)


def forecast_ingest(
    spark: SparkSession, tables_dir: str, as_of: dt.date | None = None, lake_root: str | None = None, service: Service | None = None
) -> DataFrame:
    """Request every site's forecast, land each issue and write the current daily outlook per site.

    Stored responses of every issue (`weather_payloads`) answer unless a service is given, such as `ingest.remote()`.
    """
    sites, specs = tables.weather_sites(spark, tables_dir), tables.dataset_specs(spark, tables_dir)
    root, service = lake_root or storage.fresh_lake_root(spark), service or replay.weather(_payloads(spark, tables_dir), every_issue=True)
    return ingest.forecast_ingest(spark, sites, specs, root, as_of or dt.date.today(), service)


def statistics_ingest(spark: SparkSession, tables_dir: str, lake_root: str | None = None, service: Service | None = None) -> DataFrame:
    """Request every specified statistics dataset, land the answers and write observations, rejects and indicators.

    Stored responses (`sdmx_payloads`) answer unless a service is given, such as `ingest.remote(**ingest.SLOW)`.
    """
    root, service = lake_root or storage.fresh_lake_root(spark), service or replay.statistics(tables.sdmx_payloads(spark, tables_dir))
    return ingest.statistics_ingest(spark, tables.dataset_specs(spark, tables_dir), root, service)


def demographics_ingest(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fetch the specified statistics, land them and rebuild the statistics tables."""
    return ingest.demographics_ingest(spark, tables.dataset_specs(spark, tables_dir), lake_root or storage.fresh_lake_root(spark))


# Forecasting model


def next_day_temperature_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-location linear model of next-day mean temperature with held-out and baseline errors."""
    return model.next_day_temperature_model(_daily(spark, tables_dir))


def hourly_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly temperature minus its location's normal for that calendar month and hour of day."""
    return hourly.hourly_anomaly(_hourly(spark, tables_dir))


def forecast_bias_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error by lead day and local hour of day against archived hours."""
    payloads = _payloads(spark, tables_dir)
    return forecast.forecast_bias_by_hour(*_forecasts_and_readings(payloads))


def next_day_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tomorrow's mean temperature per location from the latest complete day and the location's trained model."""
    daily = _daily(spark, tables_dir)
    return model.next_day_forecast(daily, model.next_day_temperature_model(daily))
