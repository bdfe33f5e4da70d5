"""The temperature forecast: its measured columns, its accuracy, and what it depends on."""

import math
from datetime import date

import pytest

from sensorium.operators.forecast import temperature_forecast
from sensorium.plans.summaries import FORECAST_DAY_TEMPERATURES_SQL, hourly_temperature_forecast
from tests.support import assert_same_rows, data_dir, run_sql

T0 = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC
HOUR = 3_600_000


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_day_before(spark, folder):
    found = hourly_temperature_forecast(spark, data_dir(folder)).cache()
    assert_same_rows(found.drop("forecast"), run_sql(data_dir(folder), FORECAST_DAY_TEMPERATURES_SQL), ["type_id", "hour"])
    rows = found.collect()
    assert all(math.isfinite(r.forecast) for r in rows)
    both = [r for r in rows if r.actual is not None and r.day_before is not None]
    error = sum(abs(r.forecast - r.actual) for r in both)
    assert error < 0.95 * sum(abs(r.day_before - r.actual) for r in both)


def _forecasts(spark, rows):
    readings = spark.createDataFrame(rows, "type_id int, event_time long, temperature double")
    return {(r.type_id, r.hour): r for r in temperature_forecast(readings, date(2026, 3, 4)).collect()}


def test_later_readings_and_few_known_hours(spark):
    wave = [(1, T0 + h * HOUR, 20 + 5 * math.cos(2 * math.pi * h / 24)) for h in range(48)]
    few = [(2, T0 + HOUR, 7.0), (2, T0 - 10**13, 9.0), (3, T0, None), (4, T0 + 60 * HOUR, 1.0)]
    before = _forecasts(spark, wave + few)
    after = _forecasts(spark, wave + few + [(1, T0 + 48 * HOUR, 90.0), (2, T0 + 99 * HOUR, -90.0)])
    assert {k: r.forecast for k, r in before.items()} == {k: r.forecast for k, r in after.items()}
    assert {k[0] for k in before} == {1, 2} and len(before) == 48
    assert all(abs(before[1, h].forecast - 20 - 5 * math.cos(2 * math.pi * h / 24)) < 0.2 for h in range(24))
    assert all(abs(before[2, h].forecast - 7) < 0.01 for h in range(24))
    assert after[1, 0].actual == 90.0 and after[1, 0].day_before == 25.0 and before[1, 0].actual is None


def test_no_readings(spark):
    assert _forecasts(spark, []) == {}
