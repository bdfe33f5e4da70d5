"""Messages and dimensions at the edges of what the jobs accept, with fixed expected values."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorium import session
from sensorium.operators import decode
from sensorium.sources import tables

GOOD = '{"device_id":1,"type_id":2,"event_time":60000,"temperature":20.5,"humidity":40}'
# Made-up messages, each with whether it is one JSON object.
VALUES = [
    (GOOD, True),
    (f" {GOOD}\n", True),
    ("{}", True),
    ('{"device_id":1,"device_id":2}', True),
    (f"{GOOD} trailing", False),
    (f"{GOOD}{GOOD}", False),
    (f"{GOOD},{GOOD}", False),
    (GOOD.replace('"', "'"), False),
    ('{"temperature":NaN}', False),
    ("[1]", False),
    ("7", False),
    ("", False),
    (None, False),
]


@pytest.fixture
def records(spark):
    rows = [(0, i, value) for i, (value, _) in enumerate(VALUES)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string").withColumn("kafka_ts", F.lit("2026-03-02").cast("timestamp"))


def test_only_one_whole_object_decodes(records):
    events = {r.kafka_offset: r.ok for r in decode.decode_sensor_messages(records).collect()}
    results = {r.kafka_offset: r.ok for r in decode.decode_aggregate_messages(records).collect()}
    assert [events[i] for i in range(len(VALUES))] == [ok for _, ok in VALUES]
    assert [bool(results[i]) for i in range(len(VALUES))] == [ok for _, ok in VALUES]
    reasons = {r.kafka_offset: r.reason for r in decode.quarantined(records).collect()}
    assert reasons == {4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed", 8: "malformed", 9: "not_object", 10: "not_object", 11: "empty", 12: "null"}


def test_strict_decoding_fails_whichever_columns_are_read(records):
    with pytest.raises(PySparkException):
        decode.require_objects(records).select("device_id").collect()
    with pytest.raises(PySparkException):
        decode.require_objects(records).count()
    assert decode.require_objects(records.where("kafka_offset < 4")).count() == 4


def test_a_quoted_number_with_a_line_end_is_no_number(spark):
    value = '{"device_id":"1\\n","type_id":"2"}'
    row = decode.decode_sensor_messages(spark.createDataFrame([(0, 0, value)], "kafka_partition int, kafka_offset long, value string")).first()
    assert (row.ok, row.device_id, row.type_id) == (True, None, 2)


def test_plain_numbers_and_texts_follow_the_same_rules(spark):
    # Made-up measures and ids, each with the value it stands for.
    measures = [("20.5", 20.5), ("7", 7.0), ('"7"', 7.0), ("1e2", 100.0), ("0", 0.0), ("-0.0", 0.0), ("1e999", None), ("true", None), ("null", None), ("{}", None), ('"NaN"', None)]
    ids = [("5", 5), ('"5"', 5), ("-5", -5), ("5.0", None), ("5e0", None), ("3000000000", None), ("[5]", None), ("null", None)]
    values = [GOOD.replace("20.5", text) for text, _ in measures] + [GOOD.replace(":1,", f":{text},") for text, _ in ids]
    records = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "kafka_partition int, kafka_offset long, value string")
    rows = sorted(decode.readings(records).collect(), key=lambda r: r.kafka_offset)
    wanted = [(1, 2, 60_000, v, 40.0) for _, v in measures] + [(v, 2, 60_000, 20.5, 40.0) for _, v in ids]
    assert [tuple(r)[2:] for r in rows] == wanted


def test_a_large_topic_is_decoded_in_more_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(5_000).selectExpr("0 AS kafka_partition", "id AS kafka_offset", "'{}' AS value")
    rows.coalesce(1).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert tables.sensor_messages(spark, str(tmp_path)).rdd.getNumPartitions() == 50
    assert session.partitions_to_spread(tables.read_table(spark, str(tmp_path), "sensor_messages")) == 50
