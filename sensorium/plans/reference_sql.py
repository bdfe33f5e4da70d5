"""Reference SQL (DuckDB dialect) stating independently what the jobs return.

Each statement runs over the stored tables registered as views under their
names (``sensor_messages``, ``device_types``, ``device_type_loads``,
``aggregate_messages``) and is used by the test-suite to check the Spark plans.
They are written for clarity over small data, not for speed. Pieces shared by
several statements are composed here; each job's statement is a constant in
the module of that job.
"""

# Decoding of the event topic: every record, its ok flag and five fields.
DECODED_MESSAGES_CTE = r"""
msg AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, kafka_key, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value::JSON) = 'OBJECT' END, false) AS ok
  FROM sensor_messages
),
raw AS (
  SELECT *,
         CASE WHEN ok THEN json_extract(value, '$.device_id') END AS j_device_id,
         CASE WHEN ok THEN json_extract(value, '$.type_id') END AS j_type_id,
         CASE WHEN ok THEN json_extract(value, '$.event_time') END AS j_event_time,
         CASE WHEN ok THEN json_extract(value, '$.temperature') END AS j_temperature,
         CASE WHEN ok THEN json_extract(value, '$.humidity') END AS j_humidity
  FROM msg
),
decoded AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, kafka_key, value, ok,
    CASE WHEN json_type(j_device_id) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j_device_id::VARCHAR AS INTEGER)
         WHEN json_type(j_device_id) = 'VARCHAR' AND regexp_full_match(j_device_id ->> '$', '[+-]?[0-9]+')
         THEN TRY_CAST(j_device_id ->> '$' AS INTEGER) END AS device_id,
    CASE WHEN json_type(j_type_id) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j_type_id::VARCHAR AS INTEGER)
         WHEN json_type(j_type_id) = 'VARCHAR' AND regexp_full_match(j_type_id ->> '$', '[+-]?[0-9]+')
         THEN TRY_CAST(j_type_id ->> '$' AS INTEGER) END AS type_id,
    CASE WHEN json_type(j_event_time) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j_event_time::VARCHAR AS BIGINT)
         WHEN json_type(j_event_time) = 'VARCHAR' AND regexp_full_match(j_event_time ->> '$', '[+-]?[0-9]+')
         THEN TRY_CAST(j_event_time ->> '$' AS BIGINT) END AS event_time,
    CASE WHEN json_type(j_temperature) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j_temperature AS DOUBLE)
         WHEN json_type(j_temperature) = 'VARCHAR'
              AND regexp_full_match(j_temperature ->> '$', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(j_temperature ->> '$' AS DOUBLE) END AS temperature,
    CASE WHEN json_type(j_humidity) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(j_humidity AS DOUBLE)
         WHEN json_type(j_humidity) = 'VARCHAR'
              AND regexp_full_match(j_humidity ->> '$', '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(j_humidity ->> '$' AS DOUBLE) END AS humidity,
    j_device_id, j_type_id, j_event_time, j_temperature, j_humidity
  FROM raw
),
readings AS (
  SELECT * FROM decoded WHERE ok
),
dim AS (
  SELECT CAST(id AS INTEGER) AS id, min(type_name) AS type_name FROM device_types WHERE id IS NOT NULL GROUP BY 1
)
"""


def exact_median_sql(col: str) -> str:
    """Exact median of ``col`` over a group: the mean of the two middle values."""
    arr = f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL ELSE "
        f"({arr}[(count({col}) + 1) // 2] + {arr}[count({col}) // 2 + 1]) / 2 END"
    )


def round2_sql(expr: str) -> str:
    """Round half-even to two decimals on the exact binary value."""
    return f"printf('%.2f', {expr})::DOUBLE"


def floor_ms_sql(col: str, size_ms: int) -> str:
    return f"({col} - (({col} % {size_ms}) + {size_ms}) % {size_ms})"


def ts_sql(ms_expr: str) -> str:
    return f"make_timestamp(({ms_expr}) * 1000)"


def type_summary_sql(size_ms: int, label_offset_hours: int = 0) -> str:
    ws = floor_ms_sql("event_time", size_ms)
    label_ts = ts_sql("ws") if not label_offset_hours else f"({ts_sql('ws')} + INTERVAL {label_offset_hours} HOUR)"
    return f"""
WITH {DECODED_MESSAGES_CTE},
w AS (
  SELECT r.*, d.type_name, {ws} AS ws
  FROM readings r JOIN dim d ON r.type_id = d.id
  WHERE r.event_time IS NOT NULL
)
SELECT {ts_sql('ws')} AS window_start,
       type_id,
       strftime({label_ts}, '%H:%M') AS window_time,
       any_value(type_name) AS type_name,
       {round2_sql('avg(temperature)')} AS avg_temperature,
       {round2_sql(exact_median_sql('humidity'))} AS median_humidity
FROM w
GROUP BY ws, type_id
"""


def device_summary_sql(size_ms: int) -> str:
    ws = floor_ms_sql("event_time", size_ms)
    return f"""
WITH {DECODED_MESSAGES_CTE},
w AS (
  SELECT *, {ws} AS ws FROM readings
  WHERE device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT {ts_sql('ws')} AS window_start,
       device_id,
       count(*) AS n_readings,
       {round2_sql('avg(temperature)')} AS avg_temperature,
       {round2_sql(exact_median_sql('humidity'))} AS median_humidity
FROM w
GROUP BY ws, device_id
"""


def closed_windows_sql(base_sql: str, size_ms: int, delay_ms: int = 5_000, by_device: bool = False) -> str:
    """Rows of ``base_sql`` whose window has closed under a watermark trailing by ``delay_ms``.

    A window closes once its start plus ``size_ms + delay_ms`` is at most the
    greatest event time of the readings the stream aggregates: those joined with
    the dimension, or for per-device summaries those with a device id.
    """
    scope = "r.device_id IS NOT NULL" if by_device else "r.type_id IN (SELECT id FROM dim)"
    return f"""
SELECT s.* FROM ({base_sql}) s,
  (WITH {DECODED_MESSAGES_CTE} SELECT max(r.event_time) AS m FROM readings r WHERE {scope}) mx
WHERE epoch_ms(s.window_start) + {int(size_ms) + int(delay_ms)} <= mx.m
"""
