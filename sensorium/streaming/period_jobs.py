"""Streaming jobs over whole days and quarter hours, and the calibration of streamed readings.

Each job runs over the stored topic until it has caught up. Given the ``folder`` of
an earlier run, it takes up what has come since and returns all results so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timefns import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms, fits_timestamp, floor_ms, ms_to_timestamp, utc_date_of_ms
from sensorium.operators import decode
from sensorium.operators.delivery import results_with_window_start
from sensorium.operators.distribution import exact_distribution
from sensorium.operators.enrich import known_types, prepare_lookup
from sensorium.operators.window_functions import ALARM_SCHEMA, out_of_range_alarms
from sensorium.operators.windows import apply_to_long_windows
from sensorium.plans import reference_sql as R
from sensorium.plans.devices import SENSOR_DRIFT_REPORT_SQL, sensor_drift_report
from sensorium.plans.results import DEDUPE_AGGREGATE_MESSAGES_SQL
from sensorium.session import fresh_run_dir
from sensorium.sources import tables
from sensorium.streaming import calibration
from sensorium.streaming.periods import TIME_MS, summarise_closed_periods
from sensorium.streaming.windows import WATERMARK_DELAY_MS

QUARTER_HOUR_MS = HOUR_MS // 4
CLIMATE_SCHEMA = "day date, type_id int, measure string, n_values long, mean double, median double, low double, high double"
OVERVIEW_SCHEMA = (
    "period_start timestamp, type_name string, n_results long, min_avg_temperature double, max_avg_temperature double, "
    "min_median_humidity double, max_median_humidity double"
)


def climate_of_days(readings: DataFrame) -> DataFrame:
    """Per UTC day, device type and measure: the exact mean and median, and the range of the middle 90 percent."""
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("temperature", "humidity")])
    values = readings.select(utc_date_of_ms(TIME_MS).alias("day"), "type_id", F.inline(measures))
    return exact_distribution(values, ["day", "type_id", "measure"], "value", {"low": 5, "high": 95})


def climate_record(records: DataFrame, lookup: DataFrame, folder: str) -> DataFrame:
    """Keep the climate record of a stream of event-topic records under ``folder``; return all closed days."""
    readings = known_types(decode.readings(records), lookup).where(fits_timestamp("event_time"))
    rows = readings.select(F.col("event_time").alias(TIME_MS), "type_id", "temperature", "humidity")
    return summarise_closed_periods(rows, folder, DAY_MS, WATERMARK_DELAY_MS, climate_of_days, CLIMATE_SCHEMA)


def stream_daily_climate_record(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Each device type's climate record of all closed days, the same to the last bit on every run."""
    lookup = prepare_lookup(tables.device_types(spark, data_dir))
    folder = folder or fresh_run_dir(spark, "climate-record")
    return climate_record(tables.sensor_messages_stream(spark, data_dir), lookup, folder)


def apply_to_device_days(
    records: DataFrame,
    folder: str,
    fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call a user function once for each closed day of each device, with all its readings in order of event time.

    See :func:`sensorium.operators.windows.apply_to_long_windows` for ``fn``, whose
    key is ``(day_start_ms, device_id)``.
    """
    readings = decode.readings(records, extra=("kafka_ts",)).where(F.col("device_id").isNotNull() & fits_timestamp("event_time"))
    arrival = ["event_time", "kafka_ts", "kafka_partition", "kafka_offset"]

    def of_days(closed: DataFrame) -> DataFrame:
        keyed = closed.withColumn("day_start_ms", floor_ms("event_time", DAY_MS)).drop(TIME_MS)
        return apply_to_long_windows(keyed, ["day_start_ms", "device_id"], arrival, fn, schema)

    rows = readings.withColumn(TIME_MS, F.col("event_time"))
    return summarise_closed_periods(rows, folder, DAY_MS, WATERMARK_DELAY_MS, of_days, schema)


def stream_device_alarms(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The alarms of each device's closed days: unbroken runs of readings outside the permitted ranges."""
    folder = folder or fresh_run_dir(spark, "device-alarms")
    alarms = apply_to_device_days(tables.sensor_messages_stream(spark, data_dir), folder, out_of_range_alarms, ALARM_SCHEMA)
    return alarms.select(
        utc_date_of_ms("day_start_ms").alias("day"),
        "device_id",
        "alarm_no",
        ms_to_timestamp("alarm_start_ms").alias("alarm_start"),
        ms_to_timestamp("alarm_end_ms").alias("alarm_end"),
        "n_readings",
    )


def overview_of_results(results: DataFrame) -> DataFrame:
    """Per quarter of an hour and type name: how many results were published, and the range of their values."""
    once = results.dropDuplicates([TIME_MS, "value"])
    ranges = [f(c).alias(f"{name}_{c}") for c in ("avg_temperature", "median_humidity") for name, f in (("min", F.min), ("max", F.max))]
    periods = once.groupBy(floor_ms(TIME_MS, QUARTER_HOUR_MS).alias("start"), "type_name").agg(F.count("*").alias("n_results"), *ranges)
    return periods.select(ms_to_timestamp("start").alias("period_start"), *periods.columns[1:])


def result_overview(records: DataFrame, folder: str) -> DataFrame:
    """Keep the overview of a stream of result-topic records under ``folder``; return all closed periods."""
    results = results_with_window_start(records).where(F.col("type_name").isNotNull())
    rows = results.select(epoch_ms("window_start").alias(TIME_MS), "value", "type_name", "avg_temperature", "median_humidity")
    return summarise_closed_periods(rows, folder, QUARTER_HOUR_MS, 10 * MINUTE_MS, overview_of_results, OVERVIEW_SCHEMA)


def stream_result_overview(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The range of each type's published results in each closed quarter of an hour, redelivered results counted once."""
    records = tables.read_table_stream(spark, data_dir, tables.AGGREGATE_MESSAGES)
    return result_overview(records, folder or fresh_run_dir(spark, "result-overview"))


def calibrated_readings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every streamed reading less its device's drift of the day before, which a stored calibration table holds."""
    folder = folder or fresh_run_dir(spark, "calibrated-readings")
    table = f"{fresh_run_dir(spark, 'calibration')}/drift"
    calibration.store_calibrations(sensor_drift_report(spark, data_dir), table)
    return calibration.calibrate_stream(tables.sensor_messages_stream(spark, data_dir), table, folder)


# Reference statements (DuckDB) for the jobs above; see sensorium.plans.reference_sql.
_LATEST = (2**63 - 1) // 1000
_FITS = f"event_time BETWEEN {DAY_MS - _LATEST} AND {_LATEST}"

STREAM_DAILY_CLIMATE_RECORD_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
r AS (
  SELECT {R.floor_ms_sql('event_time', DAY_MS)} AS start, event_time, type_id, temperature, humidity
  FROM readings WHERE type_id IN (SELECT id FROM dim) AND {_FITS}
),
v AS (
  SELECT start, type_id, 'temperature' AS measure, temperature AS v FROM r WHERE temperature IS NOT NULL
  UNION ALL SELECT start, type_id, 'humidity', humidity FROM r WHERE humidity IS NOT NULL
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY start, type_id, measure ORDER BY v) AS k,
         count(*) OVER (PARTITION BY start, type_id, measure) AS n
  FROM v
)
SELECT CAST({R.ts_sql('start')} AS DATE) AS day, type_id, measure, n AS n_values, avg(v) AS mean,
       (min(v) FILTER (k = (n + 1) // 2) + min(v) FILTER (k = n // 2 + 1)) / 2 AS median,
       min(v) FILTER (k * 100 >= n * 5) AS low, min(v) FILTER (k * 100 >= n * 95) AS high
FROM o WHERE start + {DAY_MS + WATERMARK_DELAY_MS} <= (SELECT max(event_time) FROM r)
GROUP BY start, type_id, measure, n
"""

STREAM_DEVICE_ALARMS_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
r AS (
  SELECT *, {R.floor_ms_sql('event_time', DAY_MS)} AS start,
         coalesce(temperature < 15 OR temperature > 35, false) OR coalesce(humidity < 20 OR humidity > 90, false) AS outside
  FROM readings WHERE device_id IS NOT NULL AND {_FITS}
),
m AS (
  SELECT *, count(*) FILTER (NOT outside) OVER (
           PARTITION BY start, device_id ORDER BY event_time, kafka_ts, kafka_partition, kafka_offset) AS run
  FROM r WHERE temperature IS NOT NULL OR humidity IS NOT NULL
)
SELECT CAST({R.ts_sql('start')} AS DATE) AS day, device_id,
       CAST(row_number() OVER (PARTITION BY start, device_id ORDER BY run) AS INTEGER) AS alarm_no,
       {R.ts_sql('min(event_time)')} AS alarm_start, {R.ts_sql('max(event_time)')} AS alarm_end, count(*) AS n_readings
FROM m WHERE outside AND start + {DAY_MS + WATERMARK_DELAY_MS} <= (SELECT max(event_time) FROM r)
GROUP BY start, device_id, run
"""

STREAM_RESULT_OVERVIEW_SQL = f"""
WITH results AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, window_start) AS period_start
  FROM ({DEDUPE_AGGREGATE_MESSAGES_SQL}) WHERE type_name IS NOT NULL
)
SELECT period_start, type_name, count(*) AS n_results,
       min(avg_temperature) AS min_avg_temperature, max(avg_temperature) AS max_avg_temperature,
       min(median_humidity) AS min_median_humidity, max(median_humidity) AS max_median_humidity
FROM results WHERE period_start + INTERVAL 25 MINUTE <= (SELECT max(window_start) FROM results)
GROUP BY period_start, type_name
"""

CALIBRATED_READINGS_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
r AS (
  SELECT *, CASE WHEN {_FITS} THEN CAST({R.ts_sql('event_time')} AS DATE) - 1 END AS day FROM readings
)
SELECT kafka_partition, kafka_offset, device_id, type_id, event_time, d.day IS NOT NULL AS calibrated,
       CASE WHEN d.day IS NULL THEN temperature ELSE round(temperature - coalesce(temperature_drift, 0), 6) END AS temperature,
       CASE WHEN d.day IS NULL THEN humidity ELSE round(humidity - coalesce(humidity_drift, 0), 6) END AS humidity
FROM r LEFT JOIN ({SENSOR_DRIFT_REPORT_SQL}) d USING (day, type_id, device_id)
"""
