"""Delivery checks on the topics: repeated records, recovered windows, gaps and delays.

The result topic's sink is at-least-once: after a restart the job publishes
results again. Results carry only an ``HH:mm`` label in the publishing zone, so
their window start is recovered from the label and the record's publish time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.formatting import report_line
from sensorium.functions.timefns import DAY_MS, MINUTE_MS, epoch_ms, floor_ms, utc_date_of_timestamp
from sensorium.operators.decode import decode_result_values, objects_only, rows_where
from sensorium.operators.enrich import broadcast_if_small
from sensorium.session import materialize

# Zone of the published labels, as a fixed offset in milliseconds (UTC+03:00).
PUBLISHED_OFFSET_MS = 3 * 3_600_000
# A result is published at least this long after its window starts: the
# window length plus the watermark delay.
PUBLISH_LAG_MS = 65_000
LABEL_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def duplicate_values(records: DataFrame) -> DataFrame:
    """One row per JSON-object value held by two or more records.

    Copies are records with byte-equal values. first_partition / first_offset
    name the first copy in (kafka_ts, kafka_partition, kafka_offset) order;
    first_ts and last_ts bound the copies' broker times; n_copies and
    n_partitions count records and distinct partitions. Short hashes are counted
    first; only values whose hash repeats are parsed, moved and compared in full.
    """
    hashed = records.where(F.col("value").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "value", F.xxhash64("value").alias("_hash")
    )
    repeated = materialize(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "repeated-values")
    ok = objects_only(hashed.join(broadcast_if_small(repeated), "_hash", "left_semi"))
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset"))
    groups = ok.groupBy("value").agg(
        first.alias("_first"),
        F.max("kafka_ts").alias("last_ts"),
        F.count("*").alias("n_copies"),
        # A topic has few partitions; a distinct count would move the values twice.
        F.size(F.collect_set("kafka_partition")).cast("long").alias("n_partitions"),
    )
    return groups.where(F.col("n_copies") >= 2).select(
        F.col("_first.kafka_partition").alias("first_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
        F.col("_first.kafka_ts").alias("first_ts"),
        "last_ts",
        "n_copies",
        "n_partitions",
    )


def recovered_window_start(kafka_ts, window_time, offset_ms: int = PUBLISHED_OFFSET_MS) -> F.Column:
    """Window start of a result labelled ``window_time`` (HH:mm at ``offset_ms``).

    The latest minute-aligned instant w with w + 65 s at most kafka_ts whose
    wall-clock time at the offset equals the label; right whenever results are
    published less than a day after their window closed. Computed in exact
    integer microseconds.
    """
    us = F.unix_micros(F.col(kafka_ts) if isinstance(kafka_ts, str) else kafka_ts)
    label = F.col(window_time) if isinstance(window_time, str) else window_time
    minute_of_day = F.substring(label, 1, 2).cast("long") * 60 + F.substring(label, 4, 2).cast("long")
    latest_local = us - F.lit(PUBLISH_LAG_MS * 1000) + F.lit(offset_ms * 1000)
    day_us = F.lit(DAY_MS * 1000)
    day_start = latest_local - F.pmod(latest_local, day_us)
    candidate = day_start + minute_of_day * F.lit(MINUTE_MS * 1000)
    local_start = F.when(candidate > latest_local, candidate - day_us).otherwise(candidate)
    return F.timestamp_micros(local_start - F.lit(offset_ms * 1000))


def results_with_window_start(records: DataFrame) -> DataFrame:
    """Decoded results with a well-formed HH:mm label and their recovered window start.

    Columns: kafka_partition, kafka_offset, kafka_ts, value, window_start and the four fields.
    """
    decoded = decode_result_values(records.select("kafka_partition", "kafka_offset", "kafka_ts", "value"))
    valid = rows_where(decoded, F.col("ok") & F.col("window_time").rlike(LABEL_PATTERN))
    return valid.select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        "value",
        recovered_window_start("kafka_ts", "window_time").alias("window_start"),
        "window_time",
        "type_name",
        "avg_temperature",
        "median_humidity",
    )


def first_deliveries(results: DataFrame) -> DataFrame:
    """One row per distinct result (window_start, byte-equal value): its first delivery.

    The first delivery in (kafka_ts, kafka_partition, kafka_offset) order, its
    decoded fields and n_deliveries.
    """
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    payload = F.struct(
        "kafka_partition", "kafka_offset", "kafka_ts", "window_time", "type_name", "avg_temperature", "median_humidity"
    )
    grouped = results.groupBy("window_start", "value").agg(
        F.min_by(payload, order).alias("_first"), F.count("*").alias("n_deliveries")
    )
    return grouped.select(
        "_first.kafka_partition",
        "_first.kafka_offset",
        "_first.kafka_ts",
        "window_start",
        "_first.window_time",
        "_first.type_name",
        "_first.avg_temperature",
        "_first.median_humidity",
        "n_deliveries",
    )


def minute_gaps(results: DataFrame, key: str = "type_name", time_col: str = "window_start") -> DataFrame:
    """Maximal runs of minutes without a result, per key, between its first and last result.

    One aggregation per (key, UTC day) gathers the day's distinct minutes in
    order, at most 1,440 values however many results a key has, combined
    map-side. Gaps inside a day come from neighbouring minutes of that list;
    gaps across days from each day's first minute and the previous non-empty
    day's last minute, a window over one row per day. The input is read once.
    """
    ms = epoch_ms(time_col)
    days = (
        results.where(F.col(key).isNotNull())
        .select(key, ms.alias("_ms"), floor_ms(ms, DAY_MS).alias("_day"))
        .groupBy(key, "_day")
        .agg(F.array_sort(F.collect_set("_ms")).alias("_mins"))
    )
    mins = F.col("_mins")

    def gap(prev: F.Column, nxt: F.Column) -> F.Column:
        return F.struct(
            (prev + MINUTE_MS).alias("_start"), ((nxt - prev) / MINUTE_MS - 1).cast("long").alias("n_minutes")
        )

    # Each minute after the first paired with the one before it (element_at is 1-based).
    inside = F.transform(F.slice(mins, 2, F.size(mins)), lambda m, i: gap(F.element_at(mins, i + 1), m))
    prev_last = F.lag(F.element_at(mins, -1)).over(Window.partitionBy(key).orderBy("_day"))
    across = F.array(gap(F.col("_prev_last"), F.element_at(mins, 1)))
    candidates = days.withColumn("_prev_last", prev_last).select(key, F.concat(inside, across).alias("_gaps"))
    # Adjacent minutes give empty runs and a key's first day has no predecessor (NULL).
    gaps = candidates.select(key, F.inline("_gaps")).where(F.col("n_minutes") > 0)
    return gaps.select(key, F.timestamp_millis("_start").alias("gap_start"), "n_minutes")


def report_lines(records: DataFrame) -> DataFrame:
    """Every result-topic record as its console report line (NULL when it does not decode)."""
    decoded = decode_result_values(records.select("kafka_partition", "kafka_offset", "value"))
    line = F.when(
        F.col("ok"), report_line("window_time", "type_name", "avg_temperature", "median_humidity")
    )
    return decoded.select("kafka_partition", "kafka_offset", line.alias("line"))


def _delays(readings: DataFrame) -> DataFrame:
    timed = readings.where(F.col("event_time").isNotNull())
    return timed.select(
        F.col("type_id").cast("int"),
        utc_date_of_timestamp("kafka_ts").alias("day"),
        F.try_subtract(epoch_ms("kafka_ts"), F.col("event_time")).alias("delay_ms"),
    )


def ingest_delay_summary(readings: DataFrame) -> DataFrame:
    """Per (type_id, arrival day): readings, readings ahead of arrival, over 5 s late, and max delay."""
    return _delays(readings).groupBy("type_id", "day").agg(
        F.count("*").alias("n_readings"),
        F.count(F.when(F.col("delay_ms") < 0, 1)).alias("n_ahead"),
        F.count(F.when(F.col("delay_ms") > 5000, 1)).alias("n_over_5s"),
        F.max("delay_ms").alias("max_delay_ms"),
    )


def ingest_delay_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per (type_id, arrival day): exact count and approximate 50th and 99th percentile delays.

    ``percentile_approx`` keeps a mergeable summary per group (rank error at
    most 1/accuracy) and returns values that occur in the group.
    """
    q = F.percentile_approx("delay_ms", [0.5, 0.99], accuracy)
    agg = _delays(readings).groupBy("type_id", "day").agg(F.count("*").alias("n_readings"), q.alias("_q"))
    return agg.select(
        "type_id",
        "day",
        "n_readings",
        F.col("_q")[0].cast("long").alias("p50_delay_ms"),
        F.col("_q")[1].cast("long").alias("p99_delay_ms"),
    )
