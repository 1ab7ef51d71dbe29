"""Forecasts of airport pickups from flights and the calendar."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How many days of evidence the effect of flights, and those of weekday and season, have to outweigh.
FLIGHT_PENALTY, CALENDAR_PENALTY = 10.0, 300.0


def _features(rows: pd.DataFrame) -> np.ndarray:
    day = pd.to_datetime(rows["day"])
    season = 2 * np.pi * day.dt.dayofyear / 365.25
    weekdays = [(day.dt.dayofweek == i).astype(float) for i in range(6)]
    return np.column_stack([rows["flights"].astype(float), *weekdays, np.cos(season), np.sin(season)])


def fit_and_predict(history: pd.DataFrame, coming: pd.DataFrame) -> np.ndarray:
    """Trips for the days of ``coming`` by ridge regression on ``history``; without history 0."""
    if not len(history):
        return np.zeros(len(coming))
    known, mean = _features(history), history["trips"].mean()
    middle, spread = known.mean(axis=0), known.std(axis=0) + 1e-9
    known = (known - middle) / spread
    penalty = np.diag([FLIGHT_PENALTY] + [CALENDAR_PENALTY] * (known.shape[1] - 1))
    weights = np.linalg.solve(known.T @ known + penalty, known.T @ (history["trips"].to_numpy(float) - mean))
    # A season or weekday that the history lacks must not carry the forecast away.
    new = np.clip((_features(coming) - middle) / spread, -4, 4)
    return np.maximum(0, new @ weights + mean)


def forecast_pickups(arrivals: DataFrame, pickups: DataFrame, year: int) -> DataFrame:
    """Forecast trips for every (day, zone) of ``arrivals`` in ``year``: day, zone, flights, trips, predicted.

    ``arrivals`` are flights and ``pickups`` trips per day and zone; a day without row had no trips.
    Each zone's model learns from the days before ``year`` only. There is one row a day for each
    zone, so the days of one zone always fit into a task.
    """
    days = (arrivals.select("day", "zone", "flights").join(pickups.select("day", "zone", "trips"), ["day", "zone"], "left")
            .withColumn("trips", F.coalesce("trips", F.lit(0)).cast("long")))
    first = F.make_date(F.lit(year), F.lit(1), F.lit(1))

    def predict(history: pd.DataFrame, coming: pd.DataFrame) -> pd.DataFrame:
        return coming.assign(predicted=fit_and_predict(history.sort_values("day"), coming))

    coming = days.where((F.col("day") >= first) & (F.year("day") == year)).select(*[F.col(c).alias(c) for c in days.columns])
    return days.where(F.col("day") < first).groupBy("zone").cogroup(coming.groupBy("zone")).applyInPandas(
        predict, "day date, zone int, flights long, trips long, predicted double")
