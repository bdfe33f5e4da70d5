"""What a watermark delay costs: readings lost when it is short, waiting when it is long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.functions.timefns import MINUTE_MS, epoch_ms, floor_ms
from sensorium.operators.lateness import with_max_before
from sensorium.session import materialize

DELAYS_MS = (0, 1_000, 5_000, 30_000, 60_000, 600_000, 3_600_000)
NEVER = -(2**62)  # below any event time


def compare_delays(joined: DataFrame, delays_ms: tuple[int, ...] = DELAYS_MS, window_ms: int = MINUTE_MS) -> DataFrame:
    """Per delay: late readings, results that lack one, all results, and their median wait.

    The readings are replayed once for all delays. What differs between them is
    counted per window and type, and the moments at which windows close per window.
    A result waits from its window's end until the reading that closes it arrives.
    """
    spark = joined.sparkSession
    end = floor_ms("event_time", window_ms) + window_ms
    rows = with_max_before(joined.select("kafka_partition", "kafka_offset", "kafka_ts", "type_id", "event_time"), "event_time", "before")
    rows = materialize(rows.withColumn("end", end).withColumn("before", F.coalesce("before", F.lit(NEVER))), "replayed-readings")
    delays = F.explode(F.array(*[F.lit(d).cast("long") for d in delays_ms])).alias("delay_ms")

    # A reading is late if the greatest event time before it passes its window's end by the delay.
    passed = F.col("before") - F.col("end")
    late = [F.struct(F.lit(d).cast("long").alias("delay_ms"), F.count_if(passed >= d).alias("late"), F.count_if(passed < d).alias("kept")) for d in delays_ms]
    windows = rows.groupBy("end", "type_id").agg(F.array(*late).alias("late")).select("end", F.inline("late"))
    ends = windows.groupBy("delay_ms", "end").agg(
        F.sum("late").alias("late"), F.count_if(F.col("late") > 0).alias("incomplete"), F.count_if(F.col("kept") > 0).alias("results")
    )
    ends = materialize(ends, "window-ends")

    # The readings that close windows: those that take the greatest time past a further end plus delay.
    reached = floor_ms(F.col("event_time") - F.col("delay_ms"), window_ms)
    steps = rows.where("event_time > before").select("kafka_ts", "event_time", "before", delays)
    steps = steps.where(reached > floor_ms(F.col("before") - F.col("delay_ms"), window_ms))
    steps = steps.groupBy("delay_ms", reached.alias("end")).agg(F.min(epoch_ms("kafka_ts")).alias("closed_at"))
    # An end is closed by the step that reaches it or the next end after it. One row for each window end and delay.
    later = Window.partitionBy("delay_ms").orderBy(F.desc("end"))
    closing = ends.unionByName(steps, allowMissingColumns=True).withColumn("closed_at", F.last("closed_at", True).over(later))
    closed = F.col("closed_at").isNotNull() & (F.col("results") > 0)
    wait = F.when(closed, F.col("closed_at") - F.col("end"))
    found = closing.where(F.col("results").isNotNull()).groupBy("delay_ms").agg(
        F.sum("late").alias("n_late"),
        F.sum("incomplete").alias("n_incomplete"),
        F.sum(F.when(closed, F.col("results"))).alias("n_results"),
        F.call_function("percentile", wait, F.lit(0.5), F.col("results")).alias("median_wait_ms"),
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_late", "n_incomplete", "n_results")]
    return spark.range(1).select(delays).join(found, "delay_ms", "left").select("delay_ms", *counts, "median_wait_ms")
