"""The device jobs on small rows with fixed expected values."""

import json
import tempfile
from datetime import date, datetime

from sensorium.operators import archive, devices, lateness

T0 = 1_772_409_600_000  # 2026-03-02 00:00:00 UTC
RECORDS = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"


def _record(offset, second, value):
    return (0, offset, datetime(2026, 3, 2, 0, second // 60, second % 60), value if isinstance(value, str | None) else json.dumps(value))


def test_archive_is_the_same_in_one_load_or_several(spark):
    reading = {"device_id": 1, "type_id": 1, "event_time": T0, "temperature": 20.5, "humidity": None}
    undated = {**reading, "event_time": T0 * 1_000_000}
    rows = [_record(0, 0, reading), _record(1, 1, undated), _record(2, 2, "{"), _record(3, 3, reading), _record(4, 4, undated), _record(5, 5, None)]
    frames = [spark.createDataFrame(part, RECORDS) for part in (rows, rows[:2], rows[2:])]

    def load(*parts):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for part in parts:
            table = archive.add_to_archive(part, f"{folder}/readings", f"{folder}/quarantine")
        aside = spark.read.parquet(f"{folder}/quarantine").orderBy("kafka_offset").collect()
        assert [(r.kafka_offset, r.reason) for r in aside] == [(2, "malformed"), (5, "null")]
        return [(r.kafka_offset, r.event_day, r.temperature, r.humidity) for r in table.orderBy("kafka_offset").collect()]

    expected = [(0, date(2026, 3, 2), 20.5, None), (1, None, 20.5, None)]
    assert load(frames[0]) == expected
    assert load(frames[1], frames[2], frames[2], frames[0]) == expected


def _readings(spark, rows):
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp, device_id int, type_id int, event_time long, temperature double, humidity double"
    return spark.createDataFrame([(0, i, datetime(2026, 3, 2, 0, 0, i), *r) for i, r in enumerate(rows)], schema)


def test_latest_status_follows_event_time_not_arrival(spark):
    readings = _readings(
        spark,
        [(1, 1, T0 + 9, 1.0, None), (1, 5, T0, 2.0, 2.0), (2, None, None, 3.0, 3.0), (1, 1, T0 * 1_000_000, 4.0, 4.0), (None, 1, T0, 5.0, 5.0), (3, 5, T0, 6.0, 6.0)],
    )
    types = spark.createDataFrame([(1, "thermo")], "id long, type_name string")
    rows = devices.latest_status(readings, types).orderBy("device_id").collect()
    got = [(r.device_id, r.type_id, r.type_name, r.event_time, r.temperature, r.humidity, r.silent_ms) for r in rows]
    assert got == [(1, 1, "thermo", T0 + 9, 1.0, None, 2000), (2, None, None, None, 3.0, 3.0, 3000), (3, 5, None, T0, 6.0, 6.0, 0)]


def test_drift_is_measured_against_the_other_devices(spark):
    level = {1: 20.0, 2: 21.0, 3: 25.0}
    rows = [(d, 1, T0 + h * 3_600_000, t + h, None) for d, t in level.items() for h in range(3)] + [(4, 2, T0, 7.0, 50.0)]
    got = {r.device_id: (r.n_readings, r.temperature_drift, r.humidity_drift) for r in devices.daily_drift(_readings(spark, rows)).collect()}
    assert got == {1: (3, -1.0, None), 2: (3, 0.0, None), 3: (3, 4.0, None), 4: (1, 0.0, 0.0)}


def test_every_message_has_one_outcome(spark):
    def reading(type_id, event_time):
        return {"device_id": 1, "type_id": type_id, "event_time": event_time, "temperature": 1, "humidity": 1}

    values = ["[]", reading(9, T0 + 10**9), reading(None, T0), reading(1, None), reading(1, T0 * 1_000_000), reading(1, T0), reading(1, T0 + 70_000), reading(1, T0 + 5)]
    records = spark.createDataFrame([_record(i, i, v) for i, v in enumerate(values)], RECORDS)
    types = spark.createDataFrame([(1, "thermo")], "id long, type_name string")
    got = {r.outcome: r.n_records for r in lateness.message_outcomes(records, types).collect()}
    assert got == {"quarantined": 1, "unknown_type": 2, "no_event_time": 2, "published": 1, "open": 1, "late": 1}
