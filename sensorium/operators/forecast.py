"""Forecast of each device type's temperatures for the coming day.

What is learned from is the type's median temperature in every past hour, which
a broken sensor hardly moves. A level and two daily waves are fitted to these
medians; hours with more readings and recent days weigh more.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timefns import DAY_MS, HOUR_MS, floor_ms
from sensorium.operators.median import exact_medians
from sensorium.session import materialize

HALF_LIFE_DAYS = 14  # a day this much older than the newest weighs half as much
WAVES = 2  # of 24 and 12 hours
STIFFNESS = 0.01  # share of all weight that draws the waves to zero, so that few known hours give no wild ones


def daily_course(hours: np.ndarray, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The fitted temperature at each hour of a day, never beyond the values learned from."""

    def terms(at):
        angles = 2 * np.pi * np.outer(at, np.arange(1, WAVES + 1)) / 24
        return np.hstack([np.cos(angles), np.sin(angles)])

    weights = weights / weights.sum()
    usual = weights @ values
    known = terms(hours)
    centre = weights @ known
    waves = known - centre
    squares = (waves * weights[:, None]).T @ waves + STIFFNESS * np.eye(2 * WAVES)
    slopes = np.linalg.solve(squares, (waves * weights[:, None]).T @ (values - usual))
    return np.clip(usual + (terms(np.arange(24)) - centre) @ slopes, values.min(), values.max())


def temperature_forecast(joined: DataFrame, day: date) -> DataFrame:
    """Per type and hour of ``day`` (UTC): forecast, actual and day_before.

    ``joined`` are readings of known types. Every type with a temperature before the
    day has 24 rows; its forecast depends on those earlier readings alone. actual and
    day_before are the exact medians of the hour and of the one 24 hours earlier,
    NULL where there is no temperature.
    """
    start = (day - date(1970, 1, 1)).days * DAY_MS
    rows = joined.where((F.col("event_time") < start + DAY_MS) & F.col("temperature").isNotNull())
    levels = exact_medians(rows.withColumn("hour_ms", floor_ms("event_time", HOUR_MS)), ["type_id", "hour_ms"], ["temperature"])
    levels = materialize(levels.withColumn("hour", (F.pmod("hour_ms", F.lit(DAY_MS)) / HOUR_MS).cast("int")), "hour-levels")

    newest = F.max("hour_ms").over(Window.partitionBy("type_id"))
    past = levels.where(F.col("hour_ms") < start).withColumn("age", (newest - F.col("hour_ms")) / DAY_MS)
    weight = F.col("n_readings") * F.pow(F.lit(0.5), F.col("age") / HALF_LIFE_DAYS)
    by_hour = past.withColumn("weight", weight).groupBy("type_id", "hour").agg(
        F.sum("weight").alias("weight"), F.try_divide(F.sum(F.col("weight") * F.col("median_temperature")), F.sum("weight")).alias("level")
    )

    def forecast(known: pd.DataFrame) -> pd.DataFrame:  # at most 24 rows
        course = daily_course(*(known[c].to_numpy(float) for c in ("hour", "level", "weight")))
        return pd.DataFrame({"type_id": known["type_id"].iloc[0], "hour": range(24), "forecast": course})

    # An hour so old that its weight is zero has nothing to tell.
    forecasts = by_hour.where("weight > 0").groupBy("type_id").applyInPandas(forecast, "type_id int, hour int, forecast double")

    def medians_of(first_ms: int, name: str) -> DataFrame:
        in_day = levels.where(F.col("hour_ms").between(first_ms, first_ms + DAY_MS - 1))
        return in_day.select("type_id", "hour", F.col("median_temperature").alias(name))

    actual, before = medians_of(start, "actual"), medians_of(start - DAY_MS, "day_before")
    return forecasts.join(actual, ["type_id", "hour"], "left").join(before, ["type_id", "hour"], "left")
