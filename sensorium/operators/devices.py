"""Views of single devices: their latest reading, and how they read against their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.timefns import HOUR_MS, fits_timestamp, floor_ms, utc_date_of_ms
from sensorium.operators.enrich import prepare_lookup
from sensorium.operators.median import medians_of_small_groups, middle
from sensorium.session import materialize


def latest_status(readings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per device: its newest reading, its type's name, and how long it has been silent.

    ``readings`` carry kafka_ts. The newest reading has the greatest event time
    (at ties the last to arrive); one without a usable event time counts only
    when the device has no other. Silence is measured up to the last arrival
    of any device. One aggregation, combined map-side, keeps a row per device.
    """
    usable = F.when(fits_timestamp("event_time"), F.col("event_time"))
    order = F.struct(usable.alias("t"), "kafka_ts", "kafka_partition", "kafka_offset")
    fields = F.struct("type_id", "event_time", "temperature", "humidity")
    devices = (
        readings.where(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(F.max_by(fields, order).alias("newest"), F.max("kafka_ts").alias("last_arrival"))
        .select("device_id", "newest.*", "last_arrival")
    )
    devices = materialize(devices, "device-status")  # read twice, a row for each device
    last_of_all = devices.agg(F.max(F.unix_micros("last_arrival"))).scalar()
    lookup = prepare_lookup(dimension)
    named = devices.join(lookup, devices["type_id"] == lookup["id"], "left")
    return named.select(
        "device_id",
        "type_id",
        "type_name",
        "event_time",
        "temperature",
        "humidity",
        "last_arrival",
        F.floor((last_of_all - F.unix_micros("last_arrival")) / 1000).cast("long").alias("silent_ms"),
    )


def daily_drift(readings: DataFrame) -> DataFrame:
    """Per day, type and device: how far the device reads from the other devices of its type.

    A device's level is its median in an hour, the type's level the median of its
    devices' levels, so neither a chatty device nor a single broken one moves it.
    The drift is the median of the device's hourly deviations of the day. All
    medians are exact; measures are left out where NULL.
    """
    keyed = readings.where(
        F.col("device_id").isNotNull() & F.col("type_id").isNotNull() & fits_timestamp("event_time")
    ).select(floor_ms("event_time", HOUR_MS).alias("hour"), "type_id", "device_id", "temperature", "humidity")
    keyed = materialize(keyed, "device-readings")
    levels = materialize(medians_of_small_groups(keyed, ["hour", "type_id", "device_id"], ["temperature", "humidity"]), "device-levels")
    of_type = medians_of_small_groups(levels, ["hour", "type_id"], ["median_temperature", "median_humidity"]).drop("n_readings")
    deviations = levels.join(of_type, ["hour", "type_id"]).select(
        utc_date_of_ms("hour").alias("day"),
        "type_id",
        "device_id",
        "n_readings",
        (F.col("median_temperature") - F.col("median_median_temperature")).alias("temperature"),
        (F.col("median_humidity") - F.col("median_median_humidity")).alias("humidity"),
    )
    # A day has at most 24 deviations of a device.
    keys = ["day", "type_id", "device_id"]
    lists = [F.sort_array(F.collect_list(c)).alias(c) for c in ("temperature", "humidity")]
    of_day = deviations.repartition(*keys).groupBy(*keys).agg(F.sum("n_readings").alias("n_readings"), *lists)
    return of_day.select(
        *keys,
        "n_readings",
        F.round(middle(F.col("temperature")), 6).alias("temperature_drift"),
        F.round(middle(F.col("humidity")), 6).alias("humidity_drift"),
    )
