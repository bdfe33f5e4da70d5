"""A lasting register of devices that several loads may fill at the same time.

Each load writes what it has seen of every device as a part of its own, so loads
never touch each other's files. All a part holds are least and greatest values and
sets. Merging such rows gives the same result in any order and however often a
record was loaded, so loads need no lock and may overlap or be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators import decode

PART_SCHEMA = (
    "device_id int, first_arrival timestamp, last_arrival timestamp, "
    "first_typed struct<kafka_ts: timestamp, kafka_partition: int, kafka_offset: long, type_id: int>, type_ids array<int>"
)
FINISHED_SCHEMA = "replaces array<string>, part string"


def devices_of(readings: DataFrame) -> DataFrame:
    """One row for each device that occurs in ``readings``, combined map-side."""
    typed = F.when(F.col("type_id").isNotNull(), F.struct("kafka_ts", "kafka_partition", "kafka_offset", "type_id"))
    return readings.where(F.col("device_id").isNotNull()).groupBy("device_id").agg(
        F.min("kafka_ts").alias("first_arrival"),
        F.max("kafka_ts").alias("last_arrival"),
        F.min(typed).alias("first_typed"),
        F.collect_set("type_id").alias("type_ids"),
    )


def merged(parts: DataFrame) -> DataFrame:
    """One row for each device from the rows of several parts."""
    return parts.groupBy("device_id").agg(
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.min("first_typed").alias("first_typed"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("type_ids")))).alias("type_ids"),
    )


def _add_part(rows: DataFrame, register: str, replaces: list[str]) -> None:
    part = uuid.uuid4().hex
    rows.write.parquet(f"{register}/devices/part={part}")
    entry = rows.sparkSession.createDataFrame([(replaces,)], "replaces array<string>")
    entry.coalesce(1).write.parquet(f"{register}/finished/part={part}")


def _current_parts(spark: SparkSession, register: str) -> DataFrame:
    """The rows of the finished parts that no later part replaces."""
    finished = spark.read.schema(FINISHED_SCHEMA).parquet(f"{register}/finished")
    replaced = finished.select(F.explode("replaces").alias("part"))
    rows = spark.read.schema(f"{PART_SCHEMA}, part string").parquet(f"{register}/devices")
    return rows.join(finished.select("part").join(replaced, "part", "left_anti"), "part", "left_semi")


def load_devices(records: DataFrame, register: str) -> None:
    """Add the devices of topic records to the register; any number of loads may run at once."""
    _add_part(devices_of(decode.readings(records, extra=("kafka_ts",))), register, [])


def merge_parts(spark: SparkSession, register: str) -> None:
    """Replace the parts of finished loads by one, so that reading stays fast after many loads.

    Loads may go on meanwhile. The old parts stay stored but are no longer read.
    """
    current = _current_parts(spark, register)
    parts = [row.part for row in current.select("part").distinct().collect()]  # one for each load since the last merge
    _add_part(merged(current.where(F.col("part").isin(parts))), register, parts)


def read_register(spark: SparkSession, register: str) -> DataFrame:
    """One row for each device: first and last arrival, the type it first reported, and all its types."""
    return merged(_current_parts(spark, register)).select(
        "device_id", "first_arrival", "last_arrival", F.col("first_typed.type_id").alias("type_id"), "type_ids"
    )
