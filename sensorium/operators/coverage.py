"""Both sides of the lookup join: which readings it drops and which types it serves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.operators.enrich import prepare_lookup


def type_coverage(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per id in the dimension or seen as a reading's type_id.

    Readings are counted per type id first (partial aggregation; one row per
    distinct id), then fully outer-joined with the small dimension.
    """
    counts = readings.where(F.col("type_id").isNotNull()).groupBy(F.col("type_id").cast("long").alias("tid")).agg(
        F.count("*").alias("n")
    )
    dim = prepare_lookup(dimension).select(F.col("id").cast("long").alias("did"), "type_name")
    both = counts.join(dim, counts["tid"] == dim["did"], "full_outer")
    return both.select(
        F.coalesce("did", "tid").alias("type_id"),
        F.col("did").isNotNull().alias("in_dimension"),
        "type_name",
        F.coalesce("n", F.lit(0).cast("long")).alias("n_readings"),
    )


def unmatched_readings(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per type id (NULL one group) that the join drops: readings, devices, event-time range."""
    ids = prepare_lookup(dimension).select(F.col("id").alias("_known"))
    dropped = readings.join(ids, readings["type_id"] == ids["_known"], "left").where(F.col("_known").isNull())
    return dropped.groupBy(F.col("type_id").cast("int").alias("type_id")).agg(
        F.count("*").alias("n_readings"),
        F.countDistinct("device_id").alias("n_devices"),
        F.min("event_time").alias("min_event_time"),
        F.max("event_time").alias("max_event_time"),
    )
