"""A minute summary on a stream that drops exactly the late readings, and keeps a record of them.

Spark moves a stream's watermark between micro-batches only, so what an ordinary
windowed query drops depends on how the stream is cut. Here every reading meets the
watermark that the readings before it have set, those of its own batch included.
Each batch starts from what the one before left: the greatest event time so far and
the readings of windows that are still open.

The batches must follow one another in arrival order; within a batch the order is
restored from the records' own positions. Everything a batch writes goes to folders
of its own, which it overwrites when it is replayed after a stop, and its entry in
``progress`` comes last. Readers see finished batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorium.functions.formatting import minute_label, round_half_even
from sensorium.functions.timefns import MINUTE_MS, fits_timestamp, ms_to_timestamp
from sensorium.operators import decode
from sensorium.operators.encode import json_message
from sensorium.operators.enrich import attach_names, known_types
from sensorium.operators.lateness import WATERMARK_DELAY_MS, classify_lateness, late_rows
from sensorium.operators.median import mean_and_median
from sensorium.schemas import RESULT_FIELDS
from sensorium.session import materialize
from sensorium.sources import files

LATE, RESULTS, MESSAGES, OPEN, PROGRESS = "late", "results", "messages", "open", "progress"
SCHEMAS = {
    LATE: "kafka_partition int, kafka_offset long, kafka_ts timestamp, type_id int, event_time long, window_start timestamp, watermark_ms long",
    RESULTS: "window_start timestamp, type_id int, window_time string, type_name string, avg_temperature double, median_humidity double",
    OPEN: "window_start_ms long, type_id int, temperature double, humidity double",
    PROGRESS: "n_readings long, n_dropped long, max_event_time long",
}


def finished(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the job's tables over all finished batches, with ``batch_id``."""
    last = F.max("batch_id").alias("last")
    done = spark.read.schema(f"{SCHEMAS[PROGRESS]}, batch_id long").parquet(f"{folder}/{PROGRESS}").agg(last).first()["last"]
    return spark.read.schema(f"{SCHEMAS[name]}, batch_id long").parquet(f"{folder}/{name}").where(F.col("batch_id") <= F.lit(done))


def closed_results(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """The published summary of whole windows, with each row's message (``value``)."""
    stats = mean_and_median(readings, ["window_start_ms", "type_id"], "temperature", "humidity")
    rows = attach_names(stats, lookup).select(
        ms_to_timestamp("window_start_ms").alias("window_start"),
        F.col("type_id").cast("int"),
        minute_label("window_start_ms").alias("window_time"),
        "type_name",
        round_half_even("mean_temperature").alias("avg_temperature"),
        round_half_even("median_humidity").alias("median_humidity"),
    )
    return rows.withColumn("value", json_message(*RESULT_FIELDS))


def summarise_without_late(
    records: DataFrame,
    lookup: DataFrame,
    folder: str,
    window_ms: int = MINUTE_MS,
    delay_ms: int = WATERMARK_DELAY_MS,
) -> StreamingQuery:
    """Run the summary over a record stream until caught up, under ``folder``.

    ``lookup`` is the prepared dimension. Late readings are kept in ``late``, each
    closed window's results once in ``results`` and as messages in ``messages``,
    and ``progress`` has the readings read and dropped by each batch. Running again
    with the same folder resumes where the last run stopped.
    """
    spark = records.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = lambda name, n=batch_id: f"{folder}/{name}/batch_id={n}"
        earlier, waiting = None, None
        if batch_id:
            earlier = spark.read.schema(SCHEMAS[PROGRESS]).parquet(own(PROGRESS, batch_id - 1)).first()["max_event_time"]
            waiting = spark.read.schema(SCHEMAS[OPEN]).parquet(own(OPEN, batch_id - 1))
        readings = decode.readings(batch, extra=("kafka_ts",)).drop("device_id")
        joined = known_types(readings, lookup).where(fits_timestamp("event_time"))
        classified = materialize(classify_lateness(joined, window_ms, delay_ms, earlier), "record-lateness")
        late_rows(classified).write.mode("overwrite").parquet(own(LATE))

        counts = classified.agg(F.count("*").alias("n"), F.count_if("late").alias("late"), F.max("event_time").alias("latest")).first()
        latest = max((t for t in (earlier, counts["latest"]) if t is not None), default=None)
        unfinished = classified.where("NOT late").select("window_start_ms", F.col("type_id").cast("int"), "temperature", "humidity")
        if waiting is not None:
            unfinished = unfinished.unionByName(waiting)
        closed = F.coalesce(F.col("window_start_ms") + window_ms <= F.lit(latest).cast("long") - delay_ms, F.lit(False))
        results = materialize(closed_results(unfinished.where(closed), lookup), "closed-windows")
        results.drop("value").write.mode("overwrite").parquet(own(RESULTS))
        files.write_messages(results, own(MESSAGES), "overwrite")
        unfinished.where(~closed).write.mode("overwrite").parquet(own(OPEN))
        progress = spark.createDataFrame([(counts["n"], counts["late"], latest)], SCHEMAS[PROGRESS])
        progress.coalesce(1).write.mode("overwrite").parquet(own(PROGRESS))

    query = records.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(write_batch)
    started = query.trigger(availableNow=True).start()
    started.awaitTermination()
    return started
