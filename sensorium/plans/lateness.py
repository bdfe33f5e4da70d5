"""Replays of the event-time job in arrival order: late readings and the watermark.

Joined readings are those of a known device type with a non-null event time;
only they move the shared watermark, so an unknown type far ahead in time never
closes windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.functions.timefns import MINUTE_MS, fits_timestamp
from sensorium.operators import decode, lateness, windows
from sensorium.operators.delays import DELAYS_MS, compare_delays
from sensorium.operators.enrich import known_types, prepare_lookup
from sensorium.plans import reference_sql as R
from sensorium.session import fresh_run_dir, materialize
from sensorium.sources import files, tables


def joined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of a known type with an event time, and when they arrived."""
    readings = decode.readings(tables.sensor_messages(spark, data_dir), extra=("kafka_ts",)).drop("device_id")
    lookup = prepare_lookup(tables.device_types(spark, data_dir))
    return known_types(readings, lookup).where(fits_timestamp("event_time"))


def classified_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined readings with the watermark each met and whether it is late."""
    return lateness.classify_lateness(joined_readings(spark, data_dir))


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings a one-minute window drops as late under a 5-second watermark."""
    return lateness.late_rows(classified_readings(spark, data_dir))


def late_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and type with late readings: how many were dropped and kept."""
    return lateness.late_counts(classified_readings(spark, data_dir))


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared watermark and late arrivals per arrival minute."""
    return lateness.watermark_by_arrival_minute(classified_readings(spark, data_dir))


def minute_type_summary_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute summary the event-time job publishes when replaying the topic in arrival order.

    Late readings are dropped, and only windows closed by the final watermark
    are emitted.
    """
    classified = classified_readings(spark, data_dir)
    wm = lateness.final_watermark(classified)
    kept = classified.where(~F.col("late") & (F.col("window_start_ms") + MINUTE_MS <= wm))
    return windows.type_window_summary(kept.drop("window_start_ms"), tables.device_types(spark, data_dir), MINUTE_MS)


def restated_late_minutes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Correct the published minutes that dropped late readings: their old and new values.

    The corrected results are also written as messages, to ``out_dir`` or a new folder.
    """
    lookup = prepare_lookup(tables.device_types(spark, data_dir))
    restated = materialize(lateness.restated_windows(classified_readings(spark, data_dir), lookup), "restated-minutes")
    files.write_messages(restated, out_dir or fresh_run_dir(spark, "restated-messages"))
    return restated.drop("value")


def message_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, how many messages reached a published result and where the others were lost."""
    return lateness.message_outcomes(tables.sensor_messages(spark, data_dir), prepare_lookup(tables.device_types(spark, data_dir)))


def watermark_delay_options(spark: SparkSession, data_dir: str, delays_ms: tuple[int, ...] = DELAYS_MS) -> DataFrame:
    """For each watermark delay, the readings the minute summary would lose and how long its results would wait."""
    return compare_delays(joined_readings(spark, data_dir), delays_ms)


# Reference statements (DuckDB) for the jobs above; see sensorium.plans.reference_sql.
CLASSIFIED_CTE = f"""
{R.DECODED_MESSAGES_CTE},
j AS (
  SELECT r.* FROM readings r JOIN dim d ON r.type_id = d.id WHERE r.event_time IS NOT NULL
),
wm AS (
  SELECT *, {R.floor_ms_sql('event_time', MINUTE_MS)} AS ws,
         max(event_time) OVER (ORDER BY kafka_ts, kafka_partition, kafka_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS watermark_ms
  FROM j
),
cl AS (
  SELECT *, coalesce(ws + 60000 <= watermark_ms, false) AS late FROM wm
)
"""

LATE_READINGS_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts, type_id, event_time, {R.ts_sql('ws')} AS window_start, watermark_ms
FROM cl WHERE late
"""

LATE_COUNTS_BY_WINDOW_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT {R.ts_sql('ws')} AS window_start, type_id, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE NOT late) AS n_kept, ws + 60000 AS closed_at_ms
FROM cl GROUP BY ws, type_id HAVING count(*) FILTER (WHERE late) > 0
"""

WATERMARK_PROGRESS_SQL = f"""
WITH {CLASSIFIED_CTE},
pm AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, kafka_ts) AS arrival_minute, count(*) AS n_arrived,
         count(*) FILTER (WHERE late) AS n_late, max(event_time) AS mx
  FROM cl GROUP BY 1
)
SELECT arrival_minute, n_arrived, n_late,
       max(mx) OVER (ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 5000 AS watermark_ms
FROM pm
"""

MINUTE_TYPE_SUMMARY_ARRIVAL_ORDER_SQL = f"""
WITH {CLASSIFIED_CTE},
k AS (
  SELECT c.*, d.type_name FROM cl c JOIN dim d ON c.type_id = d.id
  WHERE NOT late AND ws + 60000 <= (SELECT max(event_time) - 5000 FROM j)
)
SELECT {R.ts_sql('ws')} AS window_start, type_id, strftime({R.ts_sql('ws')}, '%H:%M') AS window_time,
       any_value(type_name) AS type_name,
       {R.round2_sql('avg(temperature)')} AS avg_temperature,
       {R.round2_sql(R.exact_median_sql('humidity'))} AS median_humidity
FROM k GROUP BY ws, type_id
"""

RESTATED_LATE_MINUTES_SQL = f"""
WITH {CLASSIFIED_CTE}
SELECT {R.ts_sql('ws')} AS window_start, type_id, any_value(type_name) AS type_name,
       count(*) FILTER (WHERE late) AS n_late, count(*) FILTER (WHERE NOT late) > 0 AS was_published,
       {R.round2_sql('avg(temperature) FILTER (WHERE NOT late)')} AS published_avg_temperature,
       {R.round2_sql('median(humidity) FILTER (WHERE NOT late)')} AS published_median_humidity,
       {R.round2_sql('avg(temperature)')} AS avg_temperature,
       {R.round2_sql('median(humidity)')} AS median_humidity
FROM cl JOIN dim d ON cl.type_id = d.id
GROUP BY ws, type_id HAVING count(*) FILTER (WHERE late) > 0
"""

MESSAGE_ACCOUNTING_SQL = f"""
WITH {CLASSIFIED_CTE},
outcomes AS (
  SELECT kafka_ts, 'quarantined' AS outcome FROM decoded WHERE NOT ok
  UNION ALL
  SELECT kafka_ts, 'unknown_type' FROM readings WHERE type_id IS NULL OR type_id NOT IN (SELECT id FROM dim)
  UNION ALL
  SELECT kafka_ts, 'no_event_time' FROM readings WHERE type_id IN (SELECT id FROM dim) AND event_time IS NULL
  UNION ALL
  SELECT kafka_ts, CASE WHEN late THEN 'late'
                        WHEN ws + 60000 <= (SELECT max(event_time) - 5000 FROM j) THEN 'published' ELSE 'open' END
  FROM cl
)
SELECT CAST(kafka_ts AS DATE) AS arrival_day, outcome, count(*) AS n_records FROM outcomes GROUP BY ALL
"""

WATERMARK_DELAY_OPTIONS_SQL = f"""
WITH {CLASSIFIED_CTE},
d AS (SELECT CAST(unnest({list(DELAYS_MS)}) AS BIGINT) AS delay_ms),
c AS (SELECT delay_ms, ws + 60000 AS w_end, type_id, coalesce(ws + 60000 + delay_ms <= watermark_ms + 5000, false) AS late FROM wm, d),
w AS (SELECT delay_ms, w_end, type_id, count(*) FILTER (late) AS n_late, count(*) FILTER (NOT late) AS n_kept FROM c GROUP BY ALL),
m AS (SELECT greatest(watermark_ms + 5000, event_time) AS latest, min(kafka_ts) AS reached_at FROM wm GROUP BY 1),
r AS (
  SELECT delay_ms, epoch_ms(reached_at) - w_end AS wait
  FROM (SELECT *, w_end + delay_ms AS due FROM w WHERE n_kept > 0) ASOF JOIN m ON due <= latest
)
SELECT delay_ms, CAST(coalesce(sum(n_late), 0) AS BIGINT) AS n_late, count(*) FILTER (n_late > 0) AS n_incomplete,
       (SELECT count(*) FROM r WHERE r.delay_ms = d.delay_ms) AS n_results,
       (SELECT median(wait) FROM r WHERE r.delay_ms = d.delay_ms) AS median_wait_ms
FROM d LEFT JOIN w USING (delay_ms) GROUP BY delay_ms
"""
