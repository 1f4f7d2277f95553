"""Per-location linear model of next-day mean temperature.

Features of a day are its mean, maximum and minimum temperature, the two
previous days' means, its precipitation and the season (sine and cosine of
the day of year); the target is the next calendar day's mean. For each
location the earliest 80% of its days train the model and the latest 20%
are held out.

Training is an aggregation: the normal equations X'X and X'y of each
location are sums of products, computed in the JVM with partial
aggregation. Only the solve of each small system (one row per location)
runs in an Arrow-batched pandas UDF. Scoring is column arithmetic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obslake.config import LOC

LOCATION = ("location_id", *LOC)

FEATURES = ("temp_mean", "temp_max", "temp_min", "temp_mean_lag1", "temp_mean_lag2", "precipitation", "season_sin", "season_cos")

TRAIN_SHARE = 0.8

# Ridge term added to the diagonal (not to the intercept) so a location whose
# features are collinear still gets a unique solution.
RIDGE = 1e-6


def feature_rows(daily: DataFrame) -> DataFrame:
    """One row per location and day with its features and the next day's
    mean (`target`, null when that day is absent)."""
    w = Window.partitionBy("location_id").orderBy("date")

    def neighbour(offset: int) -> Column:
        shifted = F.lag if offset < 0 else F.lead
        day = shifted("date", abs(offset)).over(w)
        value = shifted("temperature_2m_mean", abs(offset)).over(w)
        return F.when(day == F.date_add("date", offset), value)

    angle = 2 * np.pi * (F.dayofyear("date") - 1) / 365.25
    return daily.select(
        *LOCATION,
        "date",
        F.col("temperature_2m_mean").alias("temp_mean"),
        F.col("temperature_2m_max").alias("temp_max"),
        F.col("temperature_2m_min").alias("temp_min"),
        neighbour(-1).alias("temp_mean_lag1"),
        neighbour(-2).alias("temp_mean_lag2"),
        F.col("precipitation_sum").alias("precipitation"),
        F.sin(angle).alias("season_sin"),
        F.cos(angle).alias("season_cos"),
        neighbour(1).alias("target"),
    )


def training_rows(daily: DataFrame) -> DataFrame:
    """Days with complete features and a next-day mean, each marked as
    training (earliest 80% of the location's days) or held out."""
    complete = feature_rows(daily).dropna(subset=[*FEATURES, "target"])
    rank = F.percent_rank().over(Window.partitionBy("location_id").orderBy("date"))
    return complete.withColumn("held_out", rank >= F.lit(TRAIN_SHARE))


def _design() -> list[Column]:
    return [F.lit(1.0)] + [F.col(f) for f in FEATURES]


def normal_equations(rows: DataFrame) -> DataFrame:
    """Per location: n, X'X (row-major, k*k) and X'y over training days."""
    x = _design()
    k = len(x)
    xtx = [F.sum(x[i] * x[j]) for i in range(k) for j in range(k)]
    xty = [F.sum(x[i] * F.col("target")) for i in range(k)]
    train = rows.where(~F.col("held_out"))
    return train.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.array(*xtx).alias("xtx"),
        F.array(*xty).alias("xty"),
    )


def _solve_one(xtx, xty) -> list[float] | None:
    a = np.asarray(xtx, dtype=float)
    k = int(round(np.sqrt(a.size)))
    a = a.reshape(k, k)
    b = np.asarray(xty, dtype=float)
    ridge = RIDGE * max(1.0, float(np.trace(a)) / k) * np.eye(k)
    ridge[0, 0] = 0.0
    try:
        return np.linalg.solve(a + ridge, b).tolist()
    except np.linalg.LinAlgError:
        return None


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def solve(xtx: pd.Series, xty: pd.Series) -> pd.Series:
    """Coefficients (intercept first) of each location's system."""
    return pd.Series([_solve_one(a, b) for a, b in zip(xtx, xty)])


def next_day_temperature_model(daily: DataFrame) -> DataFrame:
    """Coefficients and errors of each location's model: training and
    held-out RMSE, and the held-out RMSE of persistence (tomorrow = today)
    as the baseline to beat."""
    rows = training_rows(daily)
    models = normal_equations(rows).select(
        *LOCATION, "n_train", solve(F.col("xtx"), F.col("xty")).alias("coefficients")
    )
    x = _design()
    scored = rows.join(models.select("location_id", "coefficients"), "location_id", "inner")
    prediction = x[0] * F.col("coefficients")[0]
    for i in range(1, len(x)):
        prediction = prediction + x[i] * F.col("coefficients")[i]
    err = prediction - F.col("target")
    naive = F.col("temp_mean") - F.col("target")
    held = F.col("held_out")
    errors = scored.groupBy("location_id").agg(
        F.sqrt(F.avg(F.when(~held, err * err))).alias("rmse_train"),
        F.count(F.when(held, 1)).alias("n_test"),
        F.sqrt(F.avg(F.when(held, err * err))).alias("rmse_test"),
        F.sqrt(F.avg(F.when(held, naive * naive))).alias("rmse_persistence"),
    )
    return models.join(errors, "location_id", "left").select(
        *LOCATION,
        "n_train",
        "n_test",
        F.array(*[F.lit(f) for f in ("intercept", *FEATURES)]).alias("terms"),
        "coefficients",
        "rmse_train",
        "rmse_test",
        "rmse_persistence",
    )



def next_day_forecast(daily: DataFrame, models: DataFrame) -> DataFrame:
    """Tomorrow's mean temperature for each location, from its latest day
    with complete features and its trained coefficients (`models` as
    returned by `next_day_temperature_model`)."""
    ready = feature_rows(daily).dropna(subset=list(FEATURES))
    latest = ready.groupBy("location_id").agg(F.max("date").alias("date"))
    rows = ready.join(latest, ["location_id", "date"], "inner")
    scored = rows.join(models.select("location_id", "coefficients"), "location_id", "inner")
    x = _design()
    prediction = x[0] * F.col("coefficients")[0]
    for i in range(1, len(x)):
        prediction = prediction + x[i] * F.col("coefficients")[i]
    return scored.select(
        *LOCATION,
        F.col("date").alias("based_on"),
        F.date_add("date", 1).alias("forecast_date"),
        prediction.alias("temperature_2m_mean"),
    )
