"""Reading the stored tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers select
only the columns a job needs, so Parquet column pruning applies, and filters
written on the result push down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.session import partitions_to_spread, spread
from sensorium.sources.files import read_record_stream

SENSOR_MESSAGES = "sensor_messages"
DEVICE_TYPES = "device_types"
DEVICE_TYPE_LOADS = "device_type_loads"
AGGREGATE_MESSAGES = "aggregate_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A glob naming exactly the table, for the file stream source.

    The stream source lists a folder; a one-alternative glob matches the table
    whether it is stored as a single file or as a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """A table as a stream: each of its files is delivered once, in one or more micro-batches.

    The schema is taken from the stored files (footers only); a stream source
    needs it declared. Without ``files_per_batch`` the content present at start
    arrives in one micro-batch.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    return read_record_stream(spark, stream_path(data_dir, name), schema, files_per_batch)


def sensor_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the event topic: kafka_partition, kafka_offset, kafka_ts, kafka_key, value.

    Spread over all cores, and over more tasks when there are very many records,
    since decoding the values is the CPU-heavy step of every job.
    """
    return spread(read_table(spark, data_dir, SENSOR_MESSAGES), ["kafka_partition", "kafka_offset"])


def sensor_messages_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The event topic's stored records as a stream (same columns as :func:`sensor_messages`).

    When the stored topic has too few splits for its rows or for the cores, the
    stream is hash-partitioned on (kafka_partition, kafka_offset) as the batch
    reader does; a folder of many files is left as is.
    """
    stream = read_table_stream(spark, data_dir, SENSOR_MESSAGES, files_per_batch)
    target = partitions_to_spread(read_table(spark, data_dir, SENSOR_MESSAGES))
    return stream.repartition(target, "kafka_partition", "kafka_offset") if target else stream


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the result topic: kafka_partition, kafka_offset, kafka_ts, value.

    Spread over all cores like :func:`sensor_messages`, since every job on
    the result topic starts by parsing its JSON values.
    """
    return spread(read_table(spark, data_dir, AGGREGATE_MESSAGES), ["kafka_partition", "kafka_offset"])


def device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored device-type dimension as (id BIGINT, type_name STRING)."""
    df = read_table(spark, data_dir, DEVICE_TYPES)
    return df.select(F.col("id").cast("long").alias("id"), F.col("type_name").cast("string"))


def device_type_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged dimension rows: load_id, loaded_at, batch, id, type_name."""
    df = read_table(spark, data_dir, DEVICE_TYPE_LOADS)
    return df.select(
        F.col("load_id").cast("long"),
        F.col("loaded_at").cast("timestamp"),
        F.col("batch").cast("string"),
        F.col("id").cast("long"),
        F.col("type_name").cast("string"),
    )
