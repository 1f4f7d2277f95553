"""Forecast tables: the latest forecast per place and hour, and forecast
skill against the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.config import DAILY_MEASURES, DAILY_NAMES, DEFAULT_LATITUDE, DEFAULT_LONGITUDE, DEFAULT_TIMEZONE, WEATHER_FORECAST
from obslake.functions.keys import fold_negative_zero
from obslake.functions.timeparse import strict_date
from obslake.operators.gate import keep_where
from obslake.operators.latest import keep_first, latest_fetch_order
from obslake.operators.unnest import explode_section
from obslake.plans import weather as W
from obslake.sources.replay import PLACE as PLACE_ASKED
from obslake.sources.replay import asked_place

PLACE = ("latitude", "longitude", "timezone")

LATEST_COLUMNS = (
    *PLACE,
    "datetime",
    "request_id",
    "fetched_at",
    "lead_day",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_speed_10m",
)


def forecast_latest_per_hour(forecast_hourly: DataFrame) -> DataFrame:
    """For each place and local hour, the most recently issued forecast."""
    latest = keep_first(forecast_hourly, [*PLACE, "datetime"], latest_fetch_order())
    return latest.select(*LATEST_COLUMNS)


def covered(forecast_hourly: DataFrame) -> DataFrame:
    """The time from the first to the last hour that each place has forecast temperatures for."""
    fc = keep_where(forecast_hourly, F.col("temperature_2m").isNotNull())
    return fc.groupBy(*PLACE).agg(F.min("datetime").alias("since"), F.max("datetime").alias("until"))


def error_pairs(forecast_hourly: DataFrame, hourly_fact: DataFrame) -> DataFrame:
    """Each forecast hour that has an archived reading, with its temperature error `err`.

    Archive rows of one place and hour (several offsets or elevations) are
    averaged first, so each forecast hour pairs once. Archived hours outside the time that a place has forecasts for are left
    out before that, where they lie; one row per place tells this time.
    """
    fc = keep_where(forecast_hourly, F.col("temperature_2m").isNotNull()).select(
        *PLACE, "datetime", "lead_day", F.col("temperature_2m").alias("forecast")
    )
    spans = covered(forecast_hourly).select([F.col(c).alias(f"_{c}") for c in (*PLACE, "since", "until")])
    within = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PLACE] + [F.col("datetime").between(F.col("_since"), F.col("_until"))]
    archive = (
        keep_where(hourly_fact, F.col("temperature_2m").isNotNull())
        .join(F.broadcast(spans), within, "left_semi")
        .groupBy(*PLACE, "datetime")
        .agg(F.avg("temperature_2m").alias("archive"))
    )
    cond = [fc[c].eqNullSafe(archive[c]) for c in (*PLACE, "datetime")]
    return fc.join(archive, cond, "inner").select(*[fc[c] for c in (*PLACE, "datetime", "lead_day")], (F.col("forecast") - F.col("archive")).alias("err"))


def _errors() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs("err")).alias("mean_abs_error"), F.avg("err").alias("bias")]


def forecast_vs_archive_error(forecast_hourly: DataFrame, hourly_fact: DataFrame) -> DataFrame:
    """Temperature error of forecast hours against archived hours, by lead day."""
    return error_pairs(forecast_hourly, hourly_fact).groupBy("lead_day").agg(*_errors())


def forecast_calibrated(forecast_hourly: DataFrame, hourly_fact: DataFrame) -> DataFrame:
    """The latest forecast per place and hour, less the mean error of that place's earlier forecasts at the same lead day.

    Only hours before the day of issue count, so no forecast learns from what it covers. Errors are summed per date first.
    Forecasts and sums then lie on one time line per place and lead day, where a running total gives each forecast its past
    without a join over ranges.
    """
    group = [*PLACE, "lead_day"]
    day = F.unix_date("date")
    past = error_pairs(forecast_hourly, hourly_fact).groupBy(*group, F.to_date("datetime").alias("date"))
    past = past.agg(F.count("*").alias("n"), F.sum("err").alias("total")).select(*group, day.alias("day"), "n", "total")
    latest = keep_first(forecast_hourly, [*PLACE, "datetime"], latest_fetch_order())
    latest = latest.select(*group, F.unix_date("issue_date").alias("day"), F.struct("datetime", "request_id", "temperature_2m").alias("forecast"))
    before = Window.partitionBy(*group).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    line = latest.unionByName(past, allowMissingColumns=True)
    n, total = F.coalesce(F.sum("n").over(before), F.lit(0)), F.sum("total").over(before)
    rows = line.select(*group, "forecast", n.alias("n_pairs"), total.alias("total")).where(F.col("forecast").isNotNull())
    value = F.col("forecast.temperature_2m")
    calibrated = value - F.when(F.col("n_pairs") > 0, F.col("total") / F.col("n_pairs")).otherwise(0.0)
    return rows.select(*PLACE, "forecast.datetime", "forecast.request_id", "lead_day", value.alias("temperature_2m"), "n_pairs", calibrated.alias("calibrated_temperature"))


def daily_hourly_reconciliation(daily_fact: DataFrame, rollup: DataFrame) -> DataFrame:
    """Each day's reported extremes against the extremes of its hours."""
    d = daily_fact.select(
        "location_id",
        "latitude",
        "longitude",
        "timezone",
        "timezone_abbreviation",
        "utc_offset_seconds",
        "elevation",
        "date",
        F.col("temperature_2m_max").alias("daily_max"),
        F.col("temperature_2m_min").alias("daily_min"),
    )
    h = rollup.select(
        "location_id", "date", "n_hours", F.col("max_temp").alias("hourly_max"), F.col("min_temp").alias("hourly_min")
    )
    j = d.join(h, ["location_id", "date"], "inner")
    return j.select(
        "latitude",
        "longitude",
        "timezone",
        "timezone_abbreviation",
        "utc_offset_seconds",
        "elevation",
        "date",
        "n_hours",
        "daily_max",
        "hourly_max",
        (F.col("daily_max") - F.col("hourly_max")).alias("max_gap"),
        "daily_min",
        "hourly_min",
        (F.col("daily_min") - F.col("hourly_min")).alias("min_gap"),
    )


def forecast_bias_by_hour(forecast_hourly: DataFrame, hourly_fact: DataFrame) -> DataFrame:
    """Forecast error by lead day and local hour of day, with the same pairs
    as `forecast_vs_archive_error`: whether skill depends on the time of
    day."""
    return error_pairs(forecast_hourly, hourly_fact).groupBy("lead_day", F.hour("datetime").alias("hour")).agg(*_errors())


def daily_outlook(sites: DataFrame, payloads: DataFrame) -> DataFrame:
    """The current daily forecast of each site: that of the latest valid response to its coordinates and time zone.

    Responses are cut to one per place before their arrays are unpacked. Sites that share a place each get its rows.
    """
    docs = W.valid_documents(payloads, WEATHER_FORECAST, ("daily",)).select("*", *asked_place())
    current = keep_first(docs, PLACE_ASKED, latest_fetch_order())
    place = F.coalesce("latitude", F.lit(DEFAULT_LATITUDE)), F.coalesce("longitude", F.lit(DEFAULT_LONGITUDE)), F.coalesce("timezone", F.lit(DEFAULT_TIMEZONE))
    asked = sites.select("site_id", *[fold_negative_zero(c).alias(n) if n != PLACE_ASKED[2] else c.alias(n) for c, n in zip(place, PLACE_ASKED)])
    answered = asked.join(current.select(*PLACE_ASKED, "request_id", "chunk", "daily"), list(PLACE_ASKED))
    rows = explode_section(answered, "daily", DAILY_MEASURES, strict_date, ("site_id", "request_id", "chunk"), "date")
    issue = F.col("chunk").try_cast("date")
    return rows.where(F.col("reason").isNull()).select(
        "site_id", "date", "request_id", issue.alias("issue_date"), F.datediff("date", issue).alias("lead_day"), *DAILY_NAMES
    )
