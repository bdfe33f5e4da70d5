"""Decoding and enrichment jobs over the stored event topic."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import decode, enrich
from sensorium.plans import reference_sql as R
from sensorium.operators.dimension import merge_insert_if_absent
from sensorium.session import write_table
from sensorium.sources import tables
from sensorium.sources.kafka import records_from_position
from sensorium.schemas import EVENT_FIELDS

DEFAULT_START_AT = "2026-03-04 00:00:00"


def decoded_readings(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Readings of every record whose value is one JSON object, repeats kept."""
    return decode.readings(tables.sensor_messages(spark, data_dir), extra)


def decode_sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event-topic record with ``ok`` and its five decoded reading fields."""
    return decode.decode_sensor_messages(tables.sensor_messages(spark, data_dir))


def decode_sensor_messages_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`decode_sensor_messages`, but the run fails on a value that is not one JSON object."""
    records = tables.sensor_messages(spark, data_dir).select("kafka_partition", "kafka_offset", "value")
    return decode.require_objects(records).select("kafka_partition", "kafka_offset", "ok", *EVENT_FIELDS)


def sensor_message_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The records set aside because their value is not one JSON object, with the reason.

    Writes them as a table, to ``out_dir`` or a new folder, and returns that table.
    """
    return write_table(decode.quarantined(tables.sensor_messages(spark, data_dir)), out_dir, "quarantined-messages")


def decode_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event field, how the ok records carry it: valid, quoted, null, missing or bad."""
    return decode.field_report(tables.sensor_messages(spark, data_dir))


def _utc_instant(when) -> datetime:
    if isinstance(when, str):
        when = datetime.fromisoformat(when)
    return when if when.tzinfo else when.replace(tzinfo=timezone.utc)


def sensor_messages_from_position(spark: SparkSession, data_dir: str, start_at=DEFAULT_START_AT) -> DataFrame:
    """Records a consumer starting at the latest position as of ``start_at`` reads.

    ``start_at`` is a datetime or ISO text; without a zone it is taken as UTC.
    """
    records = tables.read_table(spark, data_dir, tables.SENSOR_MESSAGES)
    return records_from_position(records, F.lit(_utc_instant(start_at))).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "kafka_key", "value"
    )


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the device-type name attached; unknown or NULL type ids vanish."""
    readings = decoded_readings(spark, data_dir)
    dim = tables.device_types(spark, data_dir)
    return enrich.lookup_join(readings, dim, keep=("kafka_partition", "kafka_offset"))


def enriched_readings_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same enrichment, stated as SQL over the views ``sensor_readings`` and ``device_types``."""
    readings = decoded_readings(spark, data_dir)
    dim = tables.device_types(spark, data_dir)
    return enrich.lookup_join_sql(spark, readings, dim)


def enriched_readings_proc_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched readings stamped with their processing time."""
    return enrich.stamp_processing_time(enriched_readings(spark, data_dir))


def enriched_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment against the dimension after every staged load is merged insert-if-absent."""
    readings = decoded_readings(spark, data_dir)
    merged = merge_insert_if_absent(tables.device_types(spark, data_dir), tables.device_type_loads(spark, data_dir))
    return enrich.lookup_join(readings, merged, keep=("kafka_partition", "kafka_offset"))


def enriched_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment against the dimension as it stood when each reading arrived."""
    readings = decoded_readings(spark, data_dir, extra=("kafka_ts",))
    return enrich.lookup_join_as_of_arrival(
        readings, tables.device_types(spark, data_dir), tables.device_type_loads(spark, data_dir)
    )


# Reference statements (DuckDB) for the jobs above; see sensorium.plans.reference_sql.
DECODE_SENSOR_MESSAGES_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, ok, device_id, type_id, event_time, temperature, humidity
FROM decoded
"""

SENSOR_MESSAGE_QUARANTINE_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts,
       CASE WHEN value IS NULL THEN 'null'
            WHEN regexp_full_match(value, '\\s*') THEN 'empty'
            WHEN json_valid(value) THEN 'not_object'
            ELSE 'malformed' END AS reason,
       value
FROM decoded WHERE NOT ok
"""

_FIELD_KIND = """
CASE WHEN {j} IS NULL THEN 'missing'
     WHEN json_type({j}) = 'NULL' THEN 'null'
     WHEN json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
     WHEN json_type({j}) = 'VARCHAR' THEN 'string'
     ELSE 'other' END
"""

DECODE_FIELD_REPORT_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE},
k AS (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{f}' AS field, {_FIELD_KIND.format(j='j_' + f)} AS kind, {f} IS NOT NULL AS decoded FROM readings"
    for f in EVENT_FIELDS
) + """
)
SELECT field,
       count(*) FILTER (WHERE kind = 'number' AND decoded) AS n_valid,
       count(*) FILTER (WHERE kind = 'string' AND decoded) AS n_quoted,
       count(*) FILTER (WHERE kind = 'null') AS n_null,
       count(*) FILTER (WHERE kind = 'missing') AS n_missing,
       count(*) FILTER (WHERE kind IN ('number', 'string', 'other') AND NOT decoded) AS n_bad
FROM k GROUP BY field
"""

SENSOR_MESSAGES_FROM_POSITION_SQL = """
SELECT kafka_partition, kafka_offset, kafka_ts, kafka_key, value
FROM sensor_messages
WHERE kafka_ts >= TIMESTAMPTZ '2026-03-04 00:00:00+00'
"""

ENRICHED_READINGS_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, type_id, d.type_name, temperature, humidity, event_time
FROM readings r JOIN dim d ON r.type_id = d.id
"""

_MERGED_DIMENSION_CTE = """
valid_loads AS (
  SELECT * FROM device_type_loads
  WHERE id IS NOT NULL AND type_name IS NOT NULL AND length(type_name) <= 100
),
new_rows AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, load_id) AS rn
  FROM valid_loads WHERE id NOT IN (SELECT id FROM device_types)
),
merged AS (
  SELECT CAST(id AS BIGINT) AS id, type_name, CAST(NULL AS TIMESTAMPTZ) AS valid_from FROM device_types
  UNION ALL
  SELECT CAST(id AS BIGINT), type_name, loaded_at FROM new_rows WHERE rn = 1
)
"""

ENRICHED_AFTER_MERGE_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}, {_MERGED_DIMENSION_CTE}
SELECT kafka_partition, kafka_offset, type_id, m.type_name, temperature, humidity, event_time
FROM readings r JOIN merged m ON r.type_id = m.id
"""

ENRICHED_AS_OF_ARRIVAL_SQL = f"""
WITH {R.DECODED_MESSAGES_CTE}, {_MERGED_DIMENSION_CTE}
SELECT kafka_partition, kafka_offset, type_id, m.type_name, temperature, humidity, event_time, kafka_ts
FROM readings r JOIN merged m ON r.type_id = m.id
WHERE m.valid_from IS NULL OR r.kafka_ts >= m.valid_from
"""
