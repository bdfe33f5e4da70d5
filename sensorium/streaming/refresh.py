"""Streaming enrichment against a dimension that changes while the stream runs.

A stream-static join plans its static side once per query; rows inserted into
the dimension afterwards would reach readings only after a restart. Here each
micro-batch re-reads the dimension through a callable (a Parquet folder, a table
or a JDBC read), so a type defined mid-stream joins every reading of the batches
that follow. The dimension is small; it is broadcast after its size check.

The callable receives the batch's arrival mark, the latest record timestamp in
the batch. A live reader ignores it and returns the current rows; a replay of a
stored topic uses it to return the dimension as it stood when the batch arrived.

Each micro-batch is written to its own ``batch_id=<n>`` folder with overwrite,
so a batch replayed after a restart replaces its earlier attempt: the output
holds every micro-batch exactly once.
"""

from __future__ import annotations

from datetime import datetime
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorium.operators import decode
from sensorium.operators.enrich import broadcast_if_small, prepare_lookup

ENRICHED_STREAM_COLUMNS = (
    "kafka_partition",
    "kafka_offset",
    "kafka_ts",
    "type_id",
    "type_name",
    "temperature",
    "humidity",
    "event_time",
)


def enrich_batch(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Decoded readings of ``records`` joined with ``dimension`` (inner, on type id).

    Where the dimension says since when each id exists (``valid_from``, NULL for
    always), readings that arrived earlier don't join it, however large the batch is.
    """
    readings = decode.readings(records, extra=("kafka_ts",))
    dated = "valid_from" in dimension.columns
    lookup = broadcast_if_small(dimension) if dated else prepare_lookup(dimension)
    joined = readings.join(lookup, readings["type_id"] == lookup["id"], "inner")
    if dated:
        joined = joined.where(lookup["valid_from"].isNull() | (readings["kafka_ts"] >= lookup["valid_from"]))
    return joined.select(
        readings["kafka_partition"],
        readings["kafka_offset"],
        readings["kafka_ts"],
        readings["type_id"],
        lookup["type_name"],
        readings["temperature"],
        readings["humidity"],
        readings["event_time"],
    )


def arrival_mark(batch: DataFrame) -> datetime | None:
    """The latest record timestamp of a micro-batch (one aggregate row)."""
    return batch.agg(F.max("kafka_ts").alias("m")).first()["m"]


def enrich_with_live_dimension(
    records: DataFrame,
    read_dimension: Callable[[datetime | None], DataFrame],
    path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Start enriching a record stream, re-reading the dimension for every micro-batch.

    ``read_dimension(arrival_mark)`` returns the dimension's rows (id, type_name
    and, if known, valid_from) for the batch.
    With ``available_now`` the query processes what the source holds and stops
    (the call returns once it has); otherwise it runs every ``interval``.
    Output rows carry the micro-batch id they were enriched in.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        mark = arrival_mark(batch)
        rows = enrich_batch(batch, read_dimension(mark)).withColumn("dimension_as_of", F.lit(mark).cast("timestamp"))
        rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def read_enriched(spark, path: str) -> DataFrame:
    """The rows written by :func:`enrich_with_live_dimension`, with their batch id."""
    schema = (
        "kafka_partition INT, kafka_offset BIGINT, kafka_ts TIMESTAMP, type_id INT, type_name STRING, "
        "temperature DOUBLE, humidity DOUBLE, event_time BIGINT, dimension_as_of TIMESTAMP, batch_id BIGINT"
    )
    return spark.read.schema(schema).parquet(path).select(*ENRICHED_STREAM_COLUMNS, "dimension_as_of", "batch_id")
