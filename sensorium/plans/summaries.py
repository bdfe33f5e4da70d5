"""Window summary jobs: the published per-minute summary and its variants.

All share one pipeline: decode the event topic, keep readings of known device
types (broadcast semi-join with the small dimension), aggregate per (window
start, key) with an exact median, then attach names to the aggregate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timefns import DAY_MS, HOUR_MS, MINUTE_MS, fits_timestamp, utc_date_of_ms
from sensorium.operators import windows
from sensorium.functions.timefns import ms_to_timestamp
from sensorium.operators.enrich import known_types, prepare_lookup
from sensorium.operators.enrich import lookup_join as enrich_lookup_join
from sensorium.operators.forecast import temperature_forecast
from sensorium.operators.window_functions import SUMMARY_ROW_SCHEMA, summary_row
from sensorium.operators.median import exact_medians
from sensorium.plans import reference_sql as R
from sensorium.plans.readings import decoded_readings
from sensorium.session import write_table
from sensorium.sources import tables

PUBLISHED_ZONE = "+03:00"


def _inputs(spark: SparkSession, data_dir: str):
    return decoded_readings(spark, data_dir), tables.device_types(spark, data_dir)


def minute_type_summary_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill of the published summary: every event-time minute and type with joined readings.

    Writes it as a table, to ``out_dir`` or a new folder, and returns that table.
    """
    readings, dim = _inputs(spark, data_dir)
    return write_table(windows.type_window_summary(readings, dim, MINUTE_MS), out_dir, "minute-type-summary")


def minute_type_summary_zoned(spark: SparkSession, data_dir: str, zone: str = PUBLISHED_ZONE) -> DataFrame:
    """The minute summary labelled ``HH:mm`` in ``zone``; grouping stays in event-time minutes."""
    readings, dim = _inputs(spark, data_dir)
    return windows.type_window_summary(readings, dim, MINUTE_MS, zone=zone)


def hourly_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary's measures per device type and event-time hour."""
    readings, dim = _inputs(spark, data_dir)
    return windows.type_window_summary(readings, dim, HOUR_MS)


def daily_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary's measures per device type and UTC day (large, skewed groups)."""
    readings, dim = _inputs(spark, data_dir)
    return windows.type_window_summary(readings, dim, DAY_MS)


def minute_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and event-time minute: n_readings, mean temperature, exact median humidity."""
    return windows.device_window_summary(decoded_readings(spark, data_dir), MINUTE_MS)


def hourly_device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and event-time hour, the hot device included."""
    return windows.device_window_summary(decoded_readings(spark, data_dir), HOUR_MS)


def minute_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and minute, the joined readings and non-null measures behind each summary row."""
    readings, dim = _inputs(spark, data_dir)
    return windows.type_window_counts(readings, dim, MINUTE_MS)


def window_reading_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per type and minute, the ascending lists of the window's temperatures and humidities."""
    readings, dim = _inputs(spark, data_dir)
    return windows.type_window_lists(readings, dim, MINUTE_MS)


def _daily_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, dim = _inputs(spark, data_dir)
    joined = known_types(readings, prepare_lookup(dim)).where(fits_timestamp("event_time"))
    return joined.withColumn("day", utc_date_of_ms("event_time"))


def daily_type_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean temperature and humidity per type and UTC day."""
    return (
        _daily_joined(spark, data_dir)
        .groupBy("day", "type_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("temperature").alias("mean_temperature"),
            F.avg("humidity").alias("mean_humidity"),
        )
        .select("day", F.col("type_id").cast("int"), "n_readings", "mean_temperature", "mean_humidity")
    )


def daily_type_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact unrounded medians of temperature and humidity per type and UTC day."""
    med = exact_medians(_daily_joined(spark, data_dir), ["day", "type_id"], ["temperature", "humidity"])
    return med.select("day", F.col("type_id").cast("int"), "median_temperature", "median_humidity")


def overall_type_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians of humidity and temperature per type over the whole topic."""
    readings, dim = _inputs(spark, data_dir)
    med = exact_medians(known_types(readings, prepare_lookup(dim)), ["type_id"], ["humidity", "temperature"])
    return med.select(F.col("type_id").cast("int"), "n_readings", "median_humidity", "median_temperature")


def hourly_temperature_forecast(spark: SparkSession, data_dir: str, day: date = date(2026, 3, 5)) -> DataFrame:
    """Each type's temperature for every hour of ``day``, forecast from all earlier readings, beside the actual one."""
    return temperature_forecast(_daily_joined(spark, data_dir), day)


# Reference statements (DuckDB) for the jobs above; see sensorium.plans.reference_sql.
MINUTE_TYPE_SUMMARY_SQL = R.type_summary_sql(MINUTE_MS)
MINUTE_TYPE_SUMMARY_ZONED_SQL = R.type_summary_sql(MINUTE_MS, label_offset_hours=3)
HOURLY_TYPE_SUMMARY_SQL = R.type_summary_sql(HOUR_MS)
DAILY_TYPE_SUMMARY_SQL = R.type_summary_sql(DAY_MS)
MINUTE_DEVICE_SUMMARY_SQL = R.device_summary_sql(MINUTE_MS)
HOURLY_DEVICE_SUMMARY_SQL = R.device_summary_sql(HOUR_MS)

MINUTE_TYPE_COUNTS_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT {R.ts_sql(R.floor_ms_sql('event_time', MINUTE_MS))} AS window_start, type_id,
       count(*) AS n_readings, count(temperature) AS n_temperature, count(humidity) AS n_humidity
FROM readings r JOIN dim d ON r.type_id = d.id
WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

WINDOW_READING_LISTS_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT {R.ts_sql(R.floor_ms_sql('event_time', MINUTE_MS))} AS window_start, type_id,
       any_value(d.type_name) AS type_name,
       coalesce(list_sort(list(temperature) FILTER (WHERE temperature IS NOT NULL)), []) AS temperatures,
       coalesce(list_sort(list(humidity) FILTER (WHERE humidity IS NOT NULL)), []) AS humidities
FROM readings r JOIN dim d ON r.type_id = d.id
WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

_DAILY = f"""
WITH {R.DECODED_MESSAGES_CTE},
j AS (
  SELECT r.*, CAST(make_timestamp(({R.floor_ms_sql('event_time', DAY_MS)}) * 1000) AS DATE) AS day
  FROM readings r JOIN dim d ON r.type_id = d.id
  WHERE event_time IS NOT NULL
)
"""

DAILY_TYPE_MEAN_SQL = _DAILY + """
SELECT day, type_id, count(*) AS n_readings, avg(temperature) AS mean_temperature, avg(humidity) AS mean_humidity
FROM j GROUP BY day, type_id
"""

DAILY_TYPE_MEDIAN_SQL = _DAILY + f"""
SELECT day, type_id,
       {R.exact_median_sql('temperature')} AS median_temperature,
       {R.exact_median_sql('humidity')} AS median_humidity
FROM j GROUP BY day, type_id
"""

OVERALL_TYPE_MEDIAN_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT type_id, count(*) AS n_readings,
       {R.exact_median_sql('humidity')} AS median_humidity,
       {R.exact_median_sql('temperature')} AS median_temperature
FROM readings r JOIN dim d ON r.type_id = d.id
GROUP BY type_id
"""

# The measured columns of the forecast of 2026-03-05; the forecast itself has no exact statement.
FORECAST_DAY_TEMPERATURES_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
j AS (
  SELECT type_id, temperature, event_time, {R.floor_ms_sql('event_time', HOUR_MS)} AS hour_ms,
         epoch_ms(TIMESTAMP '2026-03-05') AS start
  FROM readings WHERE type_id IN (SELECT id FROM dim) AND event_time IS NOT NULL AND temperature IS NOT NULL
),
m AS (SELECT type_id, hour_ms, {R.exact_median_sql('temperature')} AS median FROM j GROUP BY ALL),
t AS (SELECT DISTINCT type_id, start FROM j WHERE event_time < start)
SELECT t.type_id, CAST(h.hour AS INTEGER) AS hour, a.median AS actual, b.median AS day_before
FROM t CROSS JOIN range(24) h(hour)
LEFT JOIN m a ON a.type_id = t.type_id AND a.hour_ms = start + h.hour * 3600000
LEFT JOIN m b ON b.type_id = t.type_id AND b.hour_ms = start + (h.hour - 24) * 3600000
"""


def window_function_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user function applied to all rows of each (minute, type) window.

    The function here is :func:`sensorium.operators.window_functions.summary_row`,
    the published summary written as whole-window code; any function of the
    same shape can be passed to :func:`sensorium.operators.windows.apply_window_function`.
    """
    readings, dim = _inputs(spark, data_dir)
    enriched = enrich_lookup_join(readings, dim)
    out = windows.apply_window_function(enriched, MINUTE_MS, "type_id", summary_row, SUMMARY_ROW_SCHEMA)
    return out.select(
        ms_to_timestamp("window_start_ms").alias("window_start"),
        "type_id",
        "window_time",
        "type_name",
        "avg_temperature",
        "median_humidity",
    )
