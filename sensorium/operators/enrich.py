"""The lookup join: attach each reading's device-type name from the dimension.

Inner, equi, many-to-one on ``type_id = id``; readings whose type id is NULL or
unknown vanish. The dimension is a small keyed table, so it is broadcast to the
readings' tasks (no shuffle of the readings) after its size has been checked;
a dimension over the limit is joined by a shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.operators.dimension import dimension_at_arrival_versions

# Largest dimension, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``F.broadcast(df)`` if it provably holds at most ``max_rows`` rows, else ``df``.

    The bound is proven by counting at most ``max_rows + 1`` rows; on a streaming
    DataFrame the planner's own size estimate decides.
    """
    if df.isStreaming:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_dimension(dimension: DataFrame) -> DataFrame:
    """One row per id, (id BIGINT, type_name STRING), for the lookup join.

    The stored dimension keeps ids unique; should a copy of it repeat an id, the
    least name is used so that a reading never joins twice.
    """
    return (
        dimension.where(F.col("id").isNotNull())
        .groupBy(F.col("id").cast("bigint").alias("id"))
        .agg(F.min("type_name").alias("type_name"))
    )


def prepare_lookup(dimension: DataFrame) -> DataFrame:
    """The lookup dimension, hinted for broadcast once its size is checked.

    Prepare it once per job and pass it to every join of that job.
    """
    return broadcast_if_small(lookup_dimension(dimension))


def lookup_join(readings: DataFrame, dimension: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched readings: ``keep`` columns, then type_id, type_name, temperature, humidity, event_time."""
    dim = prepare_lookup(dimension)
    joined = readings.join(dim, readings["type_id"] == dim["id"], "inner")
    return joined.select(
        *[readings[c] for c in keep],
        readings["type_id"],
        dim["type_name"],
        readings["temperature"],
        readings["humidity"],
        readings["event_time"],
    )


def known_types(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """The readings whose type id is in the prepared lookup (a broadcast semi-join).

    If the lookup says since when each id exists (``valid_from``, NULL for always),
    readings that arrived earlier are left out.
    """
    known = readings["type_id"] == lookup["id"]
    if "valid_from" in lookup.columns:
        known &= lookup["valid_from"].isNull() | (readings["kafka_ts"] >= lookup["valid_from"])
    return readings.join(lookup, known, "left_semi")


def attach_names(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """``rows`` (with a type_id) plus the prepared lookup's type_name, inner join."""
    return rows.join(lookup, rows["type_id"] == lookup["id"], "inner").drop(lookup["id"])


ENRICH_SQL = """
SELECT r.kafka_partition AS kafka_partition,
       r.kafka_offset    AS kafka_offset,
       r.type_id         AS type_id,
       d.type_name       AS type_name,
       r.temperature     AS temperature,
       r.humidity        AS humidity,
       r.event_time      AS event_time
FROM {readings} AS r
JOIN {dimension} AS d
  ON r.type_id = d.id
"""


def lookup_join_sql(
    spark: SparkSession,
    readings: DataFrame,
    dimension: DataFrame,
    readings_view: str = "sensor_readings",
    dimension_view: str = "device_types",
) -> DataFrame:
    """The lookup join written as SQL text over named relations (temporary views)."""
    readings.createOrReplaceTempView(readings_view)
    prepare_lookup(dimension).createOrReplaceTempView(dimension_view)
    return spark.sql(ENRICH_SQL.format(readings=readings_view, dimension=dimension_view))


def stamp_processing_time(df: DataFrame, name: str = "proc_time") -> DataFrame:
    """Add the processing instant, one value per batch or micro-batch."""
    return df.withColumn(name, F.current_timestamp())


def lookup_join_as_of_arrival(readings: DataFrame, stored: DataFrame, loads: DataFrame) -> DataFrame:
    """Enrich each reading with the dimension as it stood when the reading arrived.

    Under insert-if-absent merging an id, once present, never changes its name,
    so the dimension's history is one row per id with the instant it appeared
    (stored ids: always). A reading joins the id's row if it arrived at or after
    that instant: an equi-join on the id plus a filter, with the small history
    broadcast.
    """
    versions = broadcast_if_small(dimension_at_arrival_versions(stored, loads))
    joined = readings.join(versions, readings["type_id"] == versions["id"], "inner").where(
        versions["valid_from"].isNull() | (readings["kafka_ts"] >= versions["valid_from"])
    )
    return joined.select(
        readings["kafka_partition"],
        readings["kafka_offset"],
        readings["type_id"],
        versions["type_name"],
        readings["temperature"],
        readings["humidity"],
        readings["event_time"],
        readings["kafka_ts"],
    )
