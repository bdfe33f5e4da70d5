"""Faulty temperatures, and the published means that they falsify."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.formatting import round_half_even
from sensorium.functions.timefns import DAY_MS, MINUTE_MS, floor_ms, ms_to_timestamp
from sensorium.operators.enrich import broadcast_if_small
from sensorium.operators.median import exact_medians
from sensorium.operators.windows import WINDOW_MS, with_window
from sensorium.session import materialize

MOST_DISTANCES = 10


def falsified_means(joined: DataFrame, size_ms: int = MINUTE_MS, most_distances: float = MOST_DISTANCES) -> DataFrame:
    """Per window and type with a faulty temperature: the mean with and without the faulty ones.

    A temperature is faulty if it lies more than ``most_distances`` times as far
    from its type's median of the day as the type's temperatures typically do
    (the median of their distances). Both medians ignore how far off a broken
    sensor is. ``joined`` are readings of known types.
    """
    day = ["day_ms", "type_id"]
    columns = (WINDOW_MS, *day, "device_id", "temperature")
    rows = materialize(with_window(joined, size_ms).withColumn("day_ms", floor_ms("event_time", DAY_MS)).select(*columns), "temperatures")
    usual = exact_medians(rows, day, ["temperature"]).select(*day, F.col("median_temperature").alias("usual"))
    distance = F.abs(F.col("temperature") - F.col("usual")).alias("distance")
    measured = materialize(rows.join(broadcast_if_small(usual), day).select(*columns, distance), "distances")
    typical = exact_medians(measured, day, ["distance"]).select(*day, F.col("median_distance").alias("typical"))
    faulty = F.coalesce(F.col("distance") > most_distances * F.col("typical"), F.lit(False))
    judged = measured.join(broadcast_if_small(typical), day).withColumn("faulty", faulty)
    windows = judged.groupBy(WINDOW_MS, "type_id").agg(
        F.count_if("faulty").alias("n_faulty"),
        F.array_sort(F.collect_set(F.when(F.col("faulty"), F.col("device_id")))).alias("device_ids"),
        F.avg("temperature").alias("mean"),
        F.avg(F.when(~F.col("faulty"), F.col("temperature"))).alias("corrected"),
    )
    return windows.where("n_faulty > 0").select(
        ms_to_timestamp(WINDOW_MS).alias("window_start"),
        F.col("type_id").cast("int"),
        "n_faulty",
        "device_ids",
        round_half_even("mean").alias("avg_temperature"),
        round_half_even("corrected").alias("corrected_avg_temperature"),
    )
