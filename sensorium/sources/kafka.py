"""The message transport: Kafka topics, read and written by Spark's Kafka connector.

Records are exposed with the same columns as the stored topic tables
(``kafka_partition``, ``kafka_offset``, ``kafka_ts``, ``kafka_key``, ``value``),
so decoding and the jobs downstream do not care which transport delivered them.
The connector package (``spark-sql-kafka-0-10``) must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def _as_records(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("kafka_key"),
        F.col("value").cast("string").alias("value"),
    )


def source_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    starting_timestamp_ms: int | None = None,
    group_id: str | None = None,
    min_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of a Kafka source.

    ``starting_offsets`` is ``latest`` for the streaming job (earlier messages
    are skipped) and ``earliest`` for consumers replaying a topic.
    ``starting_timestamp_ms`` starts every partition at its first record
    appended at or after that instant instead. ``min_partitions`` splits large
    offset ranges into at least that many tasks, so decoding uses every core
    when the topic has fewer partitions than the cluster has cores.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp_ms))
    else:
        opts["startingOffsets"] = starting_offsets
    if group_id:
        opts["kafka.group.id"] = group_id
    if min_partitions:
        opts["minPartitions"] = str(int(min_partitions))
    opts.update(extra or {})
    return opts


def read_topic_stream(spark: SparkSession, **options) -> DataFrame:
    """A topic as a streaming DataFrame of records; see :func:`source_options`."""
    return _as_records(spark.readStream.format("kafka").options(**source_options(**options)).load())


def read_topic(spark: SparkSession, **options) -> DataFrame:
    """A topic's current content as a batch DataFrame of records (default: from the earliest)."""
    options.setdefault("starting_offsets", "earliest")
    opts = source_options(**options)
    return _as_records(spark.read.format("kafka").options(**opts).load())


def records_from_position(records: DataFrame, start_at) -> DataFrame:
    """Records a consumer starting at ``start_at`` would read from a stored topic.

    Offsets rise with the broker timestamp inside a partition, so starting each
    partition at its latest position as of ``start_at`` keeps exactly the
    records appended at or after it. The filter pushes down to the scan.
    """
    start = start_at if isinstance(start_at, F.Column) else F.lit(start_at)
    return records.where(F.col("kafka_ts") >= start.cast("timestamp"))


def sink_options(bootstrap_servers: str, topic: str, checkpoint_location: str | None = None) -> dict:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    if checkpoint_location:
        opts["checkpointLocation"] = checkpoint_location
    return opts


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish a batch of keyless UTF-8 messages (a ``value`` column) to a topic."""
    (
        messages.select(F.col("value").cast("string"))
        .write.format("kafka")
        .options(**sink_options(bootstrap_servers, topic))
        .save()
    )


def topic_stream_writer(messages: DataFrame, bootstrap_servers: str, topic: str) -> DataStreamWriter:
    """A writer of a stream of keyless messages (a ``value`` column) to a topic.

    Kafka delivery is at-least-once: after a stop half-way, a micro-batch may be
    sent again, and readers drop the copies.
    """
    keyless = messages.select(F.col("value").cast("string"))
    return keyless.writeStream.format("kafka").outputMode("append").options(**sink_options(bootstrap_servers, topic))


def write_topic_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint_location: str):
    """Start publishing a stream of keyless messages; see :func:`topic_stream_writer`."""
    return topic_stream_writer(messages, bootstrap_servers, topic).option("checkpointLocation", checkpoint_location).start()
