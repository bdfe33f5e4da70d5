"""Jobs about single devices, and the archive of their readings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timefns import DAY_MS, HOUR_MS
from sensorium.operators import archive, devices, register
from sensorium.plans import reference_sql as R
from sensorium.plans.readings import decoded_readings
from sensorium.session import fresh_run_dir, write_table
from sensorium.sources import tables


def device_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The device board: each device's newest reading, its type's name and its silence."""
    return devices.latest_status(decoded_readings(spark, data_dir, extra=("kafka_ts",)), tables.device_types(spark, data_dir))


def sensor_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each device reads above or below its type's other devices, per day."""
    return devices.daily_drift(decoded_readings(spark, data_dir))


def sensor_reading_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the event topic in a table of typed readings, each once; returns that table.

    ``out_dir`` may hold the archive of earlier loads, to which later records are added.
    """
    out = (out_dir or fresh_run_dir(spark, "reading-archive")).rstrip("/")
    return archive.add_to_archive(tables.sensor_messages(spark, data_dir), f"{out}/readings", f"{out}/quarantine")


def device_register(spark: SparkSession, data_dir: str, folder: str | None = None, loads: int = 2) -> DataFrame:
    """The register of all devices: first and last arrival and the types reported; returned as a table.

    The first half of the topic's time comes in by ``loads`` loads that run at the same
    time, each of some partitions of the topic; a further load adds the later records.
    ``folder`` may hold the register of earlier runs.
    """
    folder = (folder or fresh_run_dir(spark, "device-register")).rstrip("/")
    records = tables.sensor_messages(spark, data_dir)
    halfway = records.agg(F.timestamp_micros(F.avg(F.unix_micros("kafka_ts")).cast("long"))).first()[0]
    later = F.coalesce(F.col("kafka_ts") >= F.lit(halfway), F.lit(True))
    share = F.pmod("kafka_partition", F.lit(loads))
    with ThreadPoolExecutor(loads) as pool:
        list(pool.map(lambda n: register.load_devices(records.where(~later & (share == n)), folder), range(loads)))
    register.load_devices(records.where(later), folder)
    register.merge_parts(spark, folder)
    return write_table(register.read_register(spark, folder), None, "devices")


# Reference statements (DuckDB) for the jobs above; see sensorium.plans.reference_sql.
_EARLIEST, _LATEST = -((2**63 - 1) // 1000) + DAY_MS, (2**63 - 1) // 1000

DEVICE_LATEST_STATUS_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
r AS (
  SELECT *, max(kafka_ts) OVER (PARTITION BY device_id) AS last_arrival, max(kafka_ts) OVER () AS last_of_all,
         row_number() OVER (
           PARTITION BY device_id
           ORDER BY CASE WHEN event_time BETWEEN {_EARLIEST} AND {_LATEST} THEN event_time END DESC NULLS LAST,
                    kafka_ts DESC, kafka_partition DESC, kafka_offset DESC) AS place
  FROM readings WHERE device_id IS NOT NULL
)
SELECT device_id, type_id, type_name, event_time, temperature, humidity, last_arrival,
       (epoch_us(last_of_all) - epoch_us(last_arrival)) // 1000 AS silent_ms
FROM r LEFT JOIN dim ON type_id = id WHERE place = 1
"""

SENSOR_DRIFT_REPORT_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
levels AS (
  SELECT {R.floor_ms_sql('event_time', HOUR_MS)} AS hour, type_id, device_id, count(*) AS n,
         median(temperature) AS t, median(humidity) AS h
  FROM readings
  WHERE device_id IS NOT NULL AND type_id IS NOT NULL AND event_time BETWEEN {_EARLIEST} AND {_LATEST}
  GROUP BY ALL
),
types AS (SELECT hour, type_id, median(t) AS type_t, median(h) AS type_h FROM levels GROUP BY ALL)
SELECT CAST({R.ts_sql('hour')} AS DATE) AS day, type_id, device_id, CAST(sum(n) AS BIGINT) AS n_readings,
       round(median(t - type_t), 6) AS temperature_drift, round(median(h - type_h), 6) AS humidity_drift
FROM levels JOIN types USING (hour, type_id) GROUP BY ALL
"""

SENSOR_READING_ARCHIVE_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS delivery
  FROM readings
)
SELECT kafka_partition, kafka_offset, kafka_ts,
       CASE WHEN event_time BETWEEN {_EARLIEST} AND {_LATEST} THEN CAST({R.ts_sql('event_time')} AS DATE) END AS event_day,
       device_id, type_id, event_time, temperature, humidity
FROM r WHERE delivery = 1
"""

DEVICE_REGISTER_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT device_id, min(kafka_ts) AS first_arrival, max(kafka_ts) AS last_arrival,
       first(type_id ORDER BY kafka_ts, kafka_partition, kafka_offset) FILTER (type_id IS NOT NULL) AS type_id,
       coalesce(list_sort(list(DISTINCT type_id) FILTER (type_id IS NOT NULL)), []) AS type_ids
FROM readings WHERE device_id IS NOT NULL GROUP BY device_id
"""
