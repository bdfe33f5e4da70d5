"""Correcting streamed readings by a calibration table that may be too large to broadcast.

The table is divided by day and ordered by device. Every micro-batch first looks up
which days and devices it holds, and reads only those from the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.timefns import fits_timestamp, utc_date_of_ms
from sensorium.operators import decode
from sensorium.operators.enrich import broadcast_if_small
from sensorium.session import materialize
from sensorium.streaming import ledger

CALIBRATION_SCHEMA = "type_id int, device_id int, n_readings long, temperature_drift double, humidity_drift double, day date"
CALIBRATED_SCHEMA = (
    "kafka_partition int, kafka_offset long, device_id int, type_id int, event_time long, calibrated boolean, "
    "temperature double, humidity double"
)
KEYS = ["day", "type_id", "device_id"]
# Up to so many different days, and devices, are listed as filters of the table; beyond it the join alone selects.
LISTED_VALUES = 10_000


def store_calibrations(drift: DataFrame, path: str) -> None:
    """Add the drift of further days to the calibration table."""
    ordered = drift.hint("rebalance", "day").sortWithinPartitions("day", "device_id")
    ordered.write.mode("append").partitionBy("day").parquet(path)


def calibrations_for(readings: DataFrame, path: str) -> DataFrame:
    """The table's rows for the keys that occur in ``readings``, each once."""
    keys = materialize(readings.select(*KEYS).dropna().distinct(), "calibration-keys")
    found = readings.sparkSession.read.schema(CALIBRATION_SCHEMA).parquet(path)
    for column in ("day", "device_id"):
        values = [row[0] for row in keys.select(column).distinct().limit(LISTED_VALUES + 1).collect()]
        if len(values) <= LISTED_VALUES:
            found = found.where(F.col(column).isin(values))
    return found.join(keys, KEYS, "left_semi").select(*KEYS, "temperature_drift", "humidity_drift")


def calibrated(readings: DataFrame, path: str) -> DataFrame:
    """Each reading less its device's drift of the day before; without one it stays as it is."""
    usable = F.when(fits_timestamp("event_time"), F.col("event_time"))
    keyed = materialize(readings.withColumn("day", F.date_sub(utc_date_of_ms(usable), 1)), "readings-to-calibrate")
    drift = broadcast_if_small(materialize(calibrations_for(keyed, path), "calibrations"))
    joined = keyed.join(drift.withColumn("calibrated", F.lit(True)), KEYS, "left")

    def corrected(measure: str):
        less_drift = F.round(F.col(measure) - F.coalesce(f"{measure}_drift", F.lit(0.0)), 6)
        return F.when(F.col("calibrated"), less_drift).otherwise(F.col(measure)).alias(measure)

    return joined.select(
        "kafka_partition",
        "kafka_offset",
        "device_id",
        "type_id",
        "event_time",
        F.coalesce("calibrated", F.lit(False)).alias("calibrated"),
        corrected("temperature"),
        corrected("humidity"),
    )


def calibrate_stream(records: DataFrame, path: str, folder: str) -> DataFrame:
    """Calibrate a stream of topic records until caught up; return all calibrated readings.

    Running again with the same ``folder`` resumes where the last run stopped.
    """
    spark, results = records.sparkSession, f"{folder}/results"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        done = ledger.last_step(spark, results)
        if done is None or batch_id > done:  # else the run stopped just after writing this batch
            ledger.add(calibrated(decode.readings(batch), path), results, batch_id)

    query = records.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write_batch)
    query.trigger(availableNow=True).start().awaitTermination()
    return ledger.read(spark, results, CALIBRATED_SCHEMA)
