"""Jobs over the result topic, and jobs that publish messages.

Consumers read the result topic from its earliest record. Publishing jobs write
keyless UTF-8 JSON messages to a folder (the file transport); on a cluster the
same DataFrames go to Kafka with :mod:`sensorium.sources.kafka`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import decode, delivery, encode
from sensorium.plans import reference_sql as R
from sensorium.plans.readings import decoded_readings
from sensorium.plans.summaries import minute_type_summary_batch
from sensorium.session import fresh_run_dir, materialize
from sensorium.sources import files, tables


def decode_aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result-topic record with ``ok`` and the four decoded result fields."""
    return decode.decode_aggregate_messages(tables.aggregate_messages(spark, data_dir))


def aggregate_window_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded results with the window start recovered from label and publish time."""
    results = delivery.results_with_window_start(tables.aggregate_messages(spark, data_dir))
    return results.drop("value", "kafka_ts")


def deduplicated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of each distinct result, with its delivery count (not written)."""
    return delivery.first_deliveries(delivery.results_with_window_start(tables.aggregate_messages(spark, data_dir)))


def dedupe_aggregate_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicate the result topic and write the results as a table; returns that table."""
    out = out_dir or fresh_run_dir(spark, "deduplicated-results")
    deduplicated_results(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def published_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of minutes without a published result, per published type name."""
    results = delivery.results_with_window_start(tables.aggregate_messages(spark, data_dir))
    return delivery.minute_gaps(results)


def published_aggregate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result-topic record rendered as the console report line."""
    return delivery.report_lines(tables.aggregate_messages(spark, data_dir))


def encode_minute_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute summary row as the result topic's JSON message."""
    return encode.encode_results(minute_type_summary_batch(spark, data_dir))


def sensor_reading_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded reading as an event-topic JSON message with its source record (not written)."""
    return encode.encode_readings(decoded_readings(spark, data_dir))


def publish_sensor_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the decoded readings as keyless UTF-8 messages to a folder.

    Returns the messages with the records they came from, stored so that the
    topic is decoded once.
    """
    messages = materialize(sensor_reading_messages(spark, data_dir), "reading-messages")
    files.write_messages(messages, out_dir or fresh_run_dir(spark, "published-readings"))
    return messages


# Reference statements (DuckDB) for the jobs above; see sensorium.plans.reference_sql.
DECODED_RESULTS_CTE = """
am AS (
  SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' END, false) AS ok
  FROM aggregate_messages
),
res AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value, ok,
    CASE WHEN ok AND json_type(value, '$.window_time') = 'VARCHAR' THEN value ->> '$.window_time' END AS window_time,
    CASE WHEN ok AND json_type(value, '$.type_name') = 'VARCHAR' THEN value ->> '$.type_name' END AS type_name,
    CASE WHEN ok AND json_type(value, '$.avg_temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(value, '$.avg_temperature') AS DOUBLE) END AS avg_temperature,
    CASE WHEN ok AND json_type(value, '$.median_humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(value, '$.median_humidity') AS DOUBLE) END AS median_humidity
  FROM am
),
ws AS (
  SELECT *,
    epoch_us(kafka_ts) - 65000000 + 10800000000 AS latest_local,
    (CAST(substr(window_time, 1, 2) AS BIGINT) * 60 + CAST(substr(window_time, 4, 2) AS BIGINT)) * 60000000 AS label_us
  FROM res
  WHERE ok AND regexp_full_match(window_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
),
ws2 AS (
  SELECT *, latest_local - ((latest_local % 86400000000) + 86400000000) % 86400000000 + label_us AS cand FROM ws
),
starts AS (
  SELECT *, make_timestamp(CASE WHEN cand > latest_local THEN cand - 86400000000 ELSE cand END - 10800000000) AS window_start
  FROM ws2
)
"""

DECODE_AGGREGATE_MESSAGES_SQL = f"""
WITH {DECODED_RESULTS_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts, ok, window_time, type_name, avg_temperature, median_humidity FROM res
"""

AGGREGATE_WINDOW_START_SQL = f"""
WITH {DECODED_RESULTS_CTE}
SELECT kafka_partition, kafka_offset, window_start, window_time, type_name, avg_temperature, median_humidity FROM starts
"""

DEDUPE_AGGREGATE_MESSAGES_SQL = f"""
WITH {DECODED_RESULTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start, value ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY window_start, value) AS n_deliveries
  FROM starts
)
SELECT kafka_partition, kafka_offset, kafka_ts, window_start, window_time, type_name, avg_temperature,
       median_humidity, n_deliveries
FROM ranked WHERE rn = 1
"""

PUBLISHED_GAPS_SQL = f"""
WITH {DECODED_RESULTS_CTE},
m AS (SELECT DISTINCT type_name, window_start FROM starts WHERE type_name IS NOT NULL),
l AS (SELECT *, lag(window_start) OVER (PARTITION BY type_name ORDER BY window_start) AS prev FROM m)
SELECT type_name, prev + INTERVAL 1 MINUTE AS gap_start,
       CAST(epoch(window_start - prev) / 60 - 1 AS BIGINT) AS n_minutes
FROM l WHERE prev IS NOT NULL AND window_start - prev > INTERVAL 1 MINUTE
"""

_PAD_RIGHT = "CASE WHEN length({x}) >= {w} THEN {x} ELSE rpad({x}, {w}, ' ') END"
_PAD_LEFT = "CASE WHEN length({x}) >= {w} THEN {x} ELSE lpad({x}, {w}, ' ') END"

PUBLISHED_AGGREGATE_REPORT_SQL = f"""
WITH {DECODED_RESULTS_CTE}
SELECT kafka_partition, kafka_offset,
       window_time || ' | ' || {_PAD_RIGHT.format(x='type_name', w=28)}
       || ' | avg t=' || {_PAD_LEFT.format(x='CAST(avg_temperature AS VARCHAR)', w=6)}
       || ' | median h=' || {_PAD_LEFT.format(x='CAST(median_humidity AS VARCHAR)', w=6)} AS line
FROM res
"""
