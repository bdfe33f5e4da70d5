"""Jobs without a reference statement: encoders by round trip, quantiles by exact ranks,
strict decoding by its failure, and the processing-time stamp by the rows it keeps."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorium.operators import decode
from sensorium.plans import quality as QA
from sensorium.plans import readings as RD
from sensorium.plans import results as RS
from sensorium.plans import summaries as SM
from sensorium.schemas import RESULT_FIELDS
from tests.support import data_dir

FOLDERS = ["sf0.001", "odd"]


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_messages_decode_back_to_the_summary(spark, folder):
    d = data_dir(folder)
    keys = ["window_start", "type_id"]
    messages = RS.encode_minute_summaries(spark, d)
    decoded = decode.decode_result_values(messages).where("ok")
    assert messages.count() == decoded.count()
    assert _rows(decoded, [*keys, *RESULT_FIELDS]) == _rows(SM.minute_type_summary_batch(spark, d), [*keys, *RESULT_FIELDS])


def _records(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, value string")


def test_strict_decoding_passes_objects_and_fails_on_anything_else(spark):
    good = ['{"device_id": 1, "type_id": 2, "event_time": 1772445600000, "temperature": 21.5, "humidity": 40}']
    out = decode.require_objects(_records(spark, good)).collect()
    assert [(r["ok"], r["device_id"], r["humidity"]) for r in out] == [(True, 1, 40.0)]
    # A truncated value, made up for the test.
    bad = good + ['{"device_id": 1, "type_id": 2, "event_ti']
    with pytest.raises(Exception, match="not one JSON object"):
        decode.require_objects(_records(spark, bad)).collect()


@pytest.mark.parametrize("folder", FOLDERS)
def test_strict_job_fails_exactly_when_a_value_would_be_quarantined(spark, folder):
    d = data_dir(folder)
    run = RD.decode_sensor_messages_strict(spark, d).write.format("noop").mode("overwrite")
    if RD.sensor_message_quarantine(spark, d).count():
        with pytest.raises(Exception, match="not one JSON object"):
            run.save()
    else:
        run.save()


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_are_within_their_rank_error(spark, folder):
    d = data_dir(folder)
    readings = RD.decoded_readings(spark, d, extra=("kafka_ts",)).where(F.col("event_time").isNotNull())
    delays = readings.select(
        F.col("type_id").cast("int").alias("type_id"),
        F.to_date("kafka_ts").alias("day"),
        (F.unix_millis("kafka_ts") - F.col("event_time")).alias("delay_ms"),
    ).toPandas()
    got = QA.ingest_delay_quantiles(spark, d).collect()
    groups = {k: np.sort(g["delay_ms"].to_numpy()) for k, g in delays.groupby(["type_id", "day"], dropna=False)}
    assert len(got) == len(groups)
    for r in got:
        key = next(k for k in groups if (k[0] == r["type_id"] or (np.isnan(k[0]) and r["type_id"] is None)) and k[1] == r["day"])
        values = groups[key]
        n = len(values)
        assert r["n_readings"] == n
        tol = n / 10_000 + 1
        for p, v in ((0.5, r["p50_delay_ms"]), (0.99, r["p99_delay_ms"])):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert hi > lo, "a percentile must be a value of its group"
            target = math.ceil(p * n)
            assert lo - tol < target <= hi + tol


def test_processing_time_stamp_keeps_every_enriched_row(spark):
    d = data_dir("sf0.001")
    stamped = RD.enriched_readings_proc_time(spark, d)
    plain = RD.enriched_readings(spark, d)
    assert _rows(stamped.drop("proc_time"), plain.columns) == _rows(plain, plain.columns)
    stamps = stamped.agg(F.count_distinct("proc_time").alias("n"), F.count(F.when(F.col("proc_time").isNull(), 1)).alias("nulls")).first()
    assert (stamps["n"], stamps["nulls"]) == (1, 0)
