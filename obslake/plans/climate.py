"""Gold and analysis tables over the daily weather fact.

Every function takes the daily fact (columns as `weather.DAILY_FACT_COLUMNS`)
and returns a DataFrame. Locations are grouped by `location_id` together with
the LOC columns it is derived from, so the grouping is the null-safe LOC
grouping while joins can use the non-null id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.config import LOC
from obslake.functions.numeric import round2

LOCATION = ("location_id", *LOC)

TREND_METRICS = (
    "yearly_avg_temp",
    "yearly_total_rain",
    "yearly_total_snow",
    "yearly_avg_wind",
    "rainfall_variability",
    "temperature_volatility",
)


def _trend_aggregates() -> list[Column]:
    """The six climate metrics, each rounded to 2 decimals."""
    return [
        round2(F.avg("temperature_2m_mean")).alias("yearly_avg_temp"),
        round2(F.sum("rain_sum")).alias("yearly_total_rain"),
        round2(F.sum("snowfall_sum")).alias("yearly_total_snow"),
        round2(F.avg("wind_speed_10m_max")).alias("yearly_avg_wind"),
        round2(F.stddev_samp("precipitation_sum")).alias("rainfall_variability"),
        round2(F.stddev_samp("temperature_2m_mean")).alias("temperature_volatility"),
    ]


def climate_trends_monthly(daily: DataFrame) -> DataFrame:
    """Climate metrics per location, year and month (the names keep `yearly`)."""
    return daily.groupBy(*LOCATION, "year", "month").agg(*_trend_aggregates())


def climate_trends_yearly(daily: DataFrame) -> DataFrame:
    """Climate metrics per location and year over the year's daily rows, with
    the hottest and coldest month.

    One shuffle on (location, year) serves both: a window attaches each
    day's monthly mean, and a single aggregate takes the metrics and the
    extreme months (a minimum over days equals the minimum over months)."""
    keys = (*LOCATION, "year")
    by_year = daily.repartition("location_id", "year")
    m = F.avg("temperature_2m_mean").over(Window.partitionBy("location_id", "year", "month"))
    with_month = by_year.withColumn("_m", m)
    ranked = F.when(F.col("_m").isNotNull(), F.struct((-F.col("_m")).alias("k"), F.col("month")))
    ranked_low = F.when(F.col("_m").isNotNull(), F.struct(F.col("_m").alias("k"), F.col("month")))
    return with_month.groupBy(*keys).agg(
        *_trend_aggregates(),
        F.min(ranked).getField("month").alias("hottest_month"),
        F.min(ranked_low).getField("month").alias("coldest_month"),
    )


def climate_year_over_year(yearly: DataFrame) -> DataFrame:
    """Change of the rounded yearly metrics against the location's previous
    calendar year (null when that year is absent)."""
    w = Window.partitionBy("location_id").orderBy("year")
    has_prev = F.lag("year").over(w) == F.col("year") - 1
    deltas = [
        F.when(has_prev, round2(F.col(metric) - F.lag(metric).over(w))).alias(delta)
        for metric, delta in (
            ("yearly_avg_temp", "delta_avg_temp"),
            ("yearly_total_rain", "delta_total_rain"),
            ("yearly_total_snow", "delta_total_snow"),
        )
    ]
    return yearly.select(*LOCATION, "year", "yearly_avg_temp", *deltas)


def calendar_month_records(daily: DataFrame) -> DataFrame:
    """Per calendar month, the warmest and coldest location-year by monthly
    mean temperature. Ties: earliest year, then LOC ascending, nulls first.

    An aggregate (not a window over 12 keys): each task reduces its rows to
    one candidate per month before the shuffle.
    """
    monthly = (
        daily.groupBy(*LOCATION, "year", "month")
        .agg(F.avg("temperature_2m_mean").alias("monthly_avg_temp"))
        .where(F.col("monthly_avg_temp").isNotNull())
    )
    tail = [F.col("year"), *[F.col(c) for c in LOC], F.col("location_id"), F.col("monthly_avg_temp")]
    picked = monthly.groupBy("month").agg(
        F.min(F.struct((-F.col("monthly_avg_temp")).alias("k"), *tail)).alias("warmest"),
        F.min(F.struct(F.col("monthly_avg_temp").alias("k"), *tail)).alias("coldest"),
    )
    rows = picked.select(
        "month",
        F.explode(
            F.array(
                F.struct(F.lit("warmest").alias("record"), F.col("warmest").alias("r")),
                F.struct(F.lit("coldest").alias("record"), F.col("coldest").alias("r")),
            )
        ).alias("x"),
    )
    return rows.select(
        "month",
        F.col("x.record").alias("record"),
        *[F.col(f"x.r.{c}").alias(c) for c in LOCATION],
        F.col("x.r.year").alias("year"),
        F.col("x.r.monthly_avg_temp").alias("monthly_avg_temp"),
    )


def monthly_climatology(daily: DataFrame) -> DataFrame:
    """Normals per location and calendar month over all years."""
    return daily.groupBy(*LOCATION, "month").agg(
        F.avg("temperature_2m_mean").alias("mean_temp"),
        F.avg("precipitation_sum").alias("mean_precipitation"),
        F.count(F.lit(1)).alias("n_days"),
        F.countDistinct("year").alias("n_years"),
    )


def daily_anomaly(daily: DataFrame) -> DataFrame:
    """Each day's mean temperature minus its location's normal for the month.

    The normal is a windowed mean over (location, month), so the fact is
    shuffled once and never joined back to an aggregate.
    """
    normal = F.avg("temperature_2m_mean").over(Window.partitionBy("location_id", "month"))
    return daily.select(
        *LOCATION,
        "date",
        "temperature_2m_mean",
        normal.alias("normal_temp"),
    ).withColumn("anomaly", F.col("temperature_2m_mean") - F.col("normal_temp"))


def climate_trend_slope(daily: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean temperature against year."""
    yearly = (
        daily.groupBy(*LOCATION, "year")
        .agg(F.avg("temperature_2m_mean").alias("y"))
        .where(F.col("y").isNotNull())
    )
    return yearly.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope(F.col("y"), F.col("year").cast("double"))).alias(
            "slope_per_year"
        ),
    )


def daily_gap_report(daily: DataFrame) -> DataFrame:
    """Coverage per location and year: days present, days missing inside the
    covered range and the first missing day."""
    w = Window.partitionBy("location_id", "year").orderBy("date")
    nxt = F.lead("date").over(w)
    marked = daily.select(*LOCATION, "year", "date").withColumn(
        "gap_start", F.when(nxt > F.date_add("date", 1), F.date_add("date", 1))
    )
    out = marked.groupBy(*LOCATION, "year").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("gap_start").alias("first_missing"),
    )
    return out.select(
        *LOCATION,
        "year",
        "first_date",
        "last_date",
        "n_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("n_days")).cast("bigint").alias("missing_days"),
        "first_missing",
    )


def diurnal_temperature_range(daily: DataFrame) -> DataFrame:
    rng = F.col("temperature_2m_max") - F.col("temperature_2m_min")
    return (
        daily.where(F.col("temperature_2m_max").isNotNull() & F.col("temperature_2m_min").isNotNull())
        .groupBy(*LOC, "year", "month")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg(rng).alias("mean_range"),
            F.max(rng).alias("max_range"),
        )
    )


def dry_spell_lengths(daily: DataFrame) -> DataFrame:
    """Longest run of consecutive dry days (precipitation_sum = 0) per
    location and year, found as islands: along the dates of a location-year,
    date minus the running count of dry days is constant within a run."""
    dry = F.coalesce(F.col("precipitation_sum") == 0, F.lit(False))
    w = Window.partitionBy("location_id", "year").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = daily.select(*LOCATION, "year", "date", dry.alias("dry")).withColumn(
        "run", F.when(F.col("dry"), F.date_sub("date", F.sum(F.col("dry").cast("int")).over(w).cast("int")))
    )
    spells = runs.groupBy(*LOCATION, "year", "run").agg(
        F.sum(F.col("dry").cast("int")).alias("length"),
        F.min("date").alias("start"),
    )
    best = F.min(F.when(F.col("run").isNotNull(), F.struct((-F.col("length")).alias("k"), F.col("start"))))
    out = spells.groupBy(*LOCATION, "year").agg(
        best.alias("best"),
        F.coalesce(F.sum(F.when(F.col("run").isNotNull(), F.col("length"))), F.lit(0)).cast("bigint").alias(
            "dry_days"
        ),
    )
    return out.select(
        *LOC,
        "year",
        F.coalesce(-F.col("best.k"), F.lit(0)).cast("int").alias("longest_spell"),
        F.col("best.start").alias("spell_start"),
        "dry_days",
    )


def approx_wet_day_percentiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of precipitation on wet days."""
    q = F.percentile_approx("precipitation_sum", [0.5, 0.95], accuracy)
    out = (
        daily.where(F.col("precipitation_sum") > 0)
        .groupBy(*LOC, "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return out.select(*LOC, "year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def heatwave_events(daily: DataFrame, percent: int = 90, least_days: int = 3) -> DataFrame:
    """Every unbroken run of at least `least_days` hot days, over the ends of months and years.

    A day is hot above the threshold of its location and calendar month: the smallest reading that `percent` of all years'
    readings do not exceed, counted in whole numbers. One shuffle by location serves thresholds and runs; a location has at most
    one row per day.
    """
    t = F.col("temperature_2m_max")
    month = Window.partitionBy("location_id", "month")
    up_to = F.count(t).over(month.orderBy(t).rangeBetween(Window.unboundedPreceding, 0))
    days = daily.select(*LOCATION, "month", "date", "temperature_2m_max").where(t.isNotNull()).repartition("location_id")
    enough = days.select("*", F.when(up_to * 100 >= F.count(t).over(month) * percent, t).alias("_enough"))
    hot = enough.withColumn("threshold", F.min("_enough").over(month)).where(t > F.col("threshold"))
    order = F.row_number().over(Window.partitionBy("location_id").orderBy("date"))
    runs = hot.withColumn("run", F.date_sub("date", order)).groupBy(*LOCATION, "run")
    found = runs.agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("n_days"),
        F.max("temperature_2m_max").alias("peak_temp"),
        F.min_by("date", F.struct(-t, F.col("date"))).alias("peak_date"),
        F.avg(t - F.col("threshold")).alias("mean_excess"),
    )
    return found.where(F.col("n_days") >= least_days).drop("run")
