"""Producer-quality and join-coverage jobs over the stored event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import audit, coverage, delivery
from sensorium.operators.enrich import known_types, prepare_lookup
from sensorium.operators.faults import falsified_means
from sensorium.plans import reference_sql as R
from sensorium.plans.readings import decoded_readings
from sensorium.sources import tables


def event_contract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record breaking the event contract, with its broken rules in order."""
    return audit.contract_audit(tables.sensor_messages(spark, data_dir), tables.device_types(spark, data_dir))


def event_contract_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per broken contract rule over the whole topic (all six rules)."""
    return audit.violation_counts(tables.sensor_messages(spark, data_dir), tables.device_types(spark, data_dir))


def type_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per dimension type, and type ids seen in readings but absent from the dimension."""
    return coverage.type_coverage(decoded_readings(spark, data_dir), tables.device_types(spark, data_dir))


def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the readings the lookup join drops (NULL or unknown type id)."""
    return coverage.unmatched_readings(decoded_readings(spark, data_dir), tables.device_types(spark, data_dir))


def duplicate_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-object values delivered more than once, with their first copy and spread."""
    return delivery.duplicate_values(tables.sensor_messages(spark, data_dir))


def ingest_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery delay per type and arrival day: counts ahead, over 5 s, and the maximum."""
    return delivery.ingest_delay_summary(decoded_readings(spark, data_dir, extra=("kafka_ts",)))


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay per type and arrival day."""
    return delivery.ingest_delay_quantiles(decoded_readings(spark, data_dir, extra=("kafka_ts",)))


def falsified_minute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published minute means that faulty temperatures falsify, with the devices and the corrected means."""
    lookup = prepare_lookup(tables.device_types(spark, data_dir))
    return falsified_means(known_types(decoded_readings(spark, data_dir), lookup))


# Reference statements (DuckDB) for the jobs above; see sensorium.plans.reference_sql.
_KINDS = f"""
WITH {R.DECODED_MESSAGES_CTE},
k AS (
  SELECT d.*,
         json_keys(CASE WHEN ok THEN value END) AS keys,
         json_type(j_type_id) IN ('BIGINT', 'UBIGINT') AS type_is_int,
         json_type(j_event_time) IN ('BIGINT', 'UBIGINT') AS time_is_int,
         CASE WHEN json_type(j_temperature) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j_temperature AS DOUBLE) END AS t_num,
         CASE WHEN json_type(j_humidity) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j_humidity AS DOUBLE) END AS h_num,
         CASE WHEN json_type(j_type_id) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j_type_id::VARCHAR AS BIGINT) END AS tid
  FROM decoded d
),
v AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN NOT ok THEN ['json'] ELSE list_filter([
           CASE WHEN list_sort(keys) <> ['device_id', 'event_time', 'humidity', 'temperature', 'type_id'] THEN 'fields' END,
           CASE WHEN tid IS NULL OR tid NOT IN (SELECT id FROM device_types) THEN 'type_id' END,
           CASE WHEN NOT time_is_int THEN 'event_time' END,
           CASE WHEN t_num IS NULL OR t_num < 15 OR t_num > 35 THEN 'temperature' END,
           CASE WHEN h_num IS NULL OR h_num < 20 OR h_num > 90 THEN 'humidity' END
         ], lambda x: x IS NOT NULL) END AS violations
  FROM k
)
"""

EVENT_CONTRACT_AUDIT_SQL = _KINDS + """
SELECT kafka_partition, kafka_offset, violations FROM v WHERE len(violations) > 0
"""

EVENT_CONTRACT_VIOLATION_COUNTS_SQL = _KINDS + """
SELECT r.rule, count(v.kafka_offset) AS n_records
FROM (VALUES ('json'), ('fields'), ('type_id'), ('event_time'), ('temperature'), ('humidity')) r(rule)
LEFT JOIN v ON list_contains(v.violations, r.rule)
GROUP BY r.rule
"""

TYPE_COVERAGE_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
c AS (SELECT CAST(type_id AS BIGINT) AS tid, count(*) AS n FROM readings WHERE type_id IS NOT NULL GROUP BY 1)
SELECT coalesce(CAST(d.id AS BIGINT), c.tid) AS type_id, d.id IS NOT NULL AS in_dimension, d.type_name,
       coalesce(c.n, 0) AS n_readings
FROM c FULL OUTER JOIN device_types d ON c.tid = d.id
"""

UNMATCHED_READINGS_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT type_id, count(*) AS n_readings, count(DISTINCT device_id) AS n_devices,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM readings WHERE type_id IS NULL OR type_id NOT IN (SELECT id FROM device_types)
GROUP BY type_id
"""

DUPLICATE_SENSOR_MESSAGES_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT arg_min(kafka_partition, (kafka_ts, kafka_partition, kafka_offset)) AS first_partition,
       arg_min(kafka_offset, (kafka_ts, kafka_partition, kafka_offset)) AS first_offset,
       min(kafka_ts) AS first_ts, max(kafka_ts) AS last_ts,
       count(*) AS n_copies, count(DISTINCT kafka_partition) AS n_partitions
FROM readings GROUP BY value HAVING count(*) >= 2
"""

_DELAYS = f"""
WITH {R.DECODED_MESSAGES_CTE},
dl AS (
  SELECT type_id, CAST(kafka_ts AT TIME ZONE 'UTC' AS DATE) AS day,
         epoch_ms(kafka_ts) - event_time AS delay_ms
  FROM readings WHERE event_time IS NOT NULL
)
"""

INGEST_DELAY_SUMMARY_SQL = _DELAYS + """
SELECT type_id, day, count(*) AS n_readings, count(*) FILTER (WHERE delay_ms < 0) AS n_ahead,
       count(*) FILTER (WHERE delay_ms > 5000) AS n_over_5s, max(delay_ms) AS max_delay_ms
FROM dl GROUP BY type_id, day
"""

FALSIFIED_MINUTE_MEANS_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
r AS (
  SELECT device_id, type_id, temperature, {R.floor_ms_sql('event_time', 60_000)} AS ws, {R.floor_ms_sql('event_time', 86_400_000)} AS day
  FROM readings WHERE type_id IN (SELECT id FROM dim) AND event_time IS NOT NULL
),
u AS (SELECT day, type_id, {R.exact_median_sql('temperature')} AS usual FROM r GROUP BY ALL),
m AS (SELECT r.*, abs(temperature - usual) AS distance FROM r JOIN u USING (day, type_id)),
t AS (SELECT day, type_id, {R.exact_median_sql('distance')} AS typical FROM m GROUP BY ALL),
f AS (SELECT m.*, coalesce(distance > 10 * typical, false) AS faulty FROM m JOIN t USING (day, type_id))
SELECT {R.ts_sql('ws')} AS window_start, type_id, count(*) FILTER (faulty) AS n_faulty,
       coalesce(list_sort(list(DISTINCT device_id) FILTER (faulty AND device_id IS NOT NULL)), []) AS device_ids,
       {R.round2_sql('avg(temperature)')} AS avg_temperature,
       {R.round2_sql('avg(temperature) FILTER (NOT faulty)')} AS corrected_avg_temperature
FROM f GROUP BY ws, type_id HAVING n_faulty > 0
"""
