"""Event-time semantics replayed in arrival order: the shared watermark and late readings.

Reading the topic in arrival order (kafka_ts, kafka_partition, kafka_offset),
the watermark before a reading is the greatest event time of the earlier joined
readings minus the delay (5 s). A reading is late when its window has closed,
i.e. window end <= watermark; a window is emitted once the watermark reaches
its end.

The watermark is a running maximum over the whole topic. It is computed
without gathering the topic in one task: the greatest event time of each
arrival second is taken first, running maxima over the days and over the seconds
of each day give each second its starting watermark, and rows are ordered only
within a second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.formatting import minute_label, round_half_even
from sensorium.functions.timefns import MINUTE_MS, epoch_ms, fits_timestamp, floor_ms, ms_to_timestamp, utc_date_of_timestamp
from sensorium.operators import decode
from sensorium.operators.encode import json_message
from sensorium.operators.enrich import attach_names, broadcast_if_small
from sensorium.operators.median import mean_and_median
from sensorium.schemas import RESULT_FIELDS
from sensorium.session import materialize

ARRIVAL_ORDER = ("kafka_ts", "kafka_partition", "kafka_offset")
WATERMARK_DELAY_MS = 5_000
SECOND_MS = 1_000
DAY_MS = 86_400_000


def with_max_before(readings: DataFrame, value: str, out: str) -> DataFrame:
    """``readings`` plus ``out``: the greatest ``value`` over all rows that arrived before each row.

    NULL for the first row; rows without a kafka_ts count as the earliest. Pass
    decoded, narrow rows: they are stored once, since they are read twice.
    """
    second = F.coalesce(floor_ms(epoch_ms("kafka_ts"), SECOND_MS), F.lit(-(2**62)))
    rows = materialize(readings.withColumn("_second", second), "arrivals")
    # One row for each second of the topic's span.
    maxima = rows.groupBy("_second").agg(F.max(value).alias("_max"))
    maxima = maxima.withColumn("_day", floor_ms("_second", DAY_MS))
    days = maxima.groupBy("_day").agg(F.max("_max").alias("_max"))
    earlier_days = F.max("_max").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    days = F.broadcast(days.select("_day", earlier_days.alias("_before_day")))
    earlier = F.max("_max").over(Window.partitionBy("_day").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1))
    seconds = maxima.select("_day", "_second", earlier.alias("_before_in_day")).join(days, "_day")
    starts = broadcast_if_small(seconds.select("_second", F.greatest("_before_day", "_before_in_day").alias("_before_second")))
    within = Window.partitionBy("_second").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_before_row", F.max(value).over(within)).join(starts, "_second")
    return ranked.withColumn(out, F.greatest("_before_second", "_before_row")).drop("_second", "_before_second", "_before_row")


def classify_lateness(
    joined: DataFrame,
    window_ms: int = MINUTE_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
    earlier_max: int | None = None,
) -> DataFrame:
    """Joined readings (known type, non-null event_time) with their watermark and lateness.

    Adds window_start_ms, watermark_ms (NULL before the first reading) and late.
    ``earlier_max`` is the greatest event time of readings that arrived before all of these.
    """
    with_max = with_max_before(joined, "event_time", "_max_before")
    if earlier_max is not None:
        with_max = with_max.withColumn("_max_before", F.greatest("_max_before", F.lit(earlier_max)))
    return with_max.select(
        "*",
        floor_ms("event_time", window_ms).alias("window_start_ms"),
        (F.col("_max_before") - delay_ms).alias("watermark_ms"),
    ).withColumn(
        "late", F.coalesce(F.col("window_start_ms") + window_ms <= F.col("watermark_ms"), F.lit(False))
    ).drop("_max_before")


def late_rows(classified: DataFrame) -> DataFrame:
    """The late readings: position, kafka_ts, type_id, event_time, window_start and the watermark met."""
    return classified.where("late").select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        F.col("type_id").cast("int"),
        "event_time",
        ms_to_timestamp("window_start_ms").alias("window_start"),
        "watermark_ms",
    )


def late_counts(classified: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Per (window, type) with a late reading: n_late, n_kept and closed_at_ms."""
    counts = classified.groupBy("window_start_ms", "type_id").agg(
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.count(F.when(~F.col("late"), 1)).alias("n_kept"),
    )
    return counts.where(F.col("n_late") > 0).select(
        ms_to_timestamp("window_start_ms").alias("window_start"),
        F.col("type_id").cast("int"),
        "n_late",
        "n_kept",
        (F.col("window_start_ms") + window_ms).alias("closed_at_ms"),
    )


def watermark_by_arrival_minute(classified: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per arrival minute with joined readings: n_arrived, n_late and the watermark at its end.

    The per-minute table has one row per minute of the topic's arrival span, so
    the running maximum over it is a single ordered window over that small table.
    """
    minute = ms_to_timestamp(floor_ms(epoch_ms("kafka_ts"), MINUTE_MS))
    per_minute = classified.groupBy(minute.alias("arrival_minute")).agg(
        F.count("*").alias("n_arrived"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.max("event_time").alias("_max"),
    )
    upto = Window.orderBy("arrival_minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.select(
        "arrival_minute", "n_arrived", "n_late", (F.max("_max").over(upto) - delay_ms).alias("watermark_ms")
    )


def final_watermark(joined: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> Column:
    """The watermark after the last reading, as a scalar subquery column."""
    return joined.agg((F.max("event_time") - delay_ms).alias("wm")).scalar()


def restated_windows(classified: DataFrame, lookup: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Per (window, type) with late readings: the summary as published, and over all its readings.

    Only the readings of such windows are aggregated. Each takes part in the
    version "all" and, unless late, in the version "published", so that one
    aggregation gives both. ``value`` is the corrected result's message.
    """
    keys = ["window_start_ms", "type_id"]
    rows = materialize(classified.select(*keys, "temperature", "humidity", "late"), "classified-readings")
    counts = rows.groupBy(*keys).agg(F.count_if("late").alias("n_late"), F.count_if(~F.col("late")).alias("n_kept"))
    affected = broadcast_if_small(materialize(counts.where("n_late > 0"), "late-windows"))
    versions = F.when(F.col("late"), F.array(F.lit("all"))).otherwise(F.array(F.lit("all"), F.lit("published")))
    both = rows.join(affected, keys).select(*keys, "temperature", "humidity", F.explode(versions).alias("version"))
    stats = mean_and_median(both, [*keys, "version"])

    def of_version(name: str, measure: str) -> Column:
        return round_half_even(F.max(F.when(F.col("version") == name, F.col(measure))))

    values = stats.groupBy(*keys).agg(
        of_version("published", "mean_temperature").alias("published_avg_temperature"),
        of_version("published", "median_humidity").alias("published_median_humidity"),
        of_version("all", "mean_temperature").alias("avg_temperature"),
        of_version("all", "median_humidity").alias("median_humidity"),
    )
    named = attach_names(values.join(affected, keys), lookup).withColumn("window_time", minute_label("window_start_ms"))
    return named.select(
        ms_to_timestamp("window_start_ms").alias("window_start"),
        F.col("type_id").cast("int"),
        "type_name",
        "n_late",
        (F.col("n_kept") > 0).alias("was_published"),
        "published_avg_temperature",
        "published_median_humidity",
        "avg_temperature",
        "median_humidity",
        json_message(*RESULT_FIELDS).alias("value"),
    )


def message_outcomes(records: DataFrame, lookup: DataFrame, window_ms: int = MINUTE_MS, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Records per arrival day and outcome, each record in exactly one.

    Outcomes: quarantined (no JSON object), unknown_type, no_event_time, late,
    open (its window had not closed at the end of the topic) and published.
    Records that never reach a window keep no event time, so they move no watermark.
    """
    decoded = decode.with_decoded_events(records.select(*ARRIVAL_ORDER, "value"))
    joined = decoded.drop("value").join(lookup.select("id"), F.col("type_id") == F.col("id"), "left")
    lost = (
        F.when(~F.col("ok"), "quarantined")
        .when(F.col("id").isNull(), "unknown_type")
        .when(~F.coalesce(fits_timestamp("event_time"), F.lit(False)), "no_event_time")
    )
    staged = joined.select(*ARRIVAL_ORDER, lost.alias("lost"), F.when(lost.isNull(), F.col("event_time")).alias("event_time"))
    classified = materialize(classify_lateness(staged, window_ms, delay_ms), "record-lateness")
    closed = F.col("window_start_ms") + window_ms <= final_watermark(classified, delay_ms)
    outcome = F.coalesce("lost", F.when(F.col("late"), "late").when(closed, "published").otherwise("open"))
    return classified.groupBy(utc_date_of_timestamp("kafka_ts").alias("arrival_day"), outcome.alias("outcome")).agg(
        F.count("*").alias("n_records")
    )
