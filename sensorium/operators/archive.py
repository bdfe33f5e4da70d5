"""A lasting table of typed readings, each kept once however often it was delivered.

Deliveries of one reading carry the same value, byte for byte, so a digest of the
value identifies the reading. The table is divided by the day of the event time;
copies share their day, so a load is compared only with the days it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.timefns import fits_timestamp, utc_date_of_ms
from sensorium.operators import decode
from sensorium.operators.dimension import is_absent
from sensorium.schemas import EVENT_FIELDS
from sensorium.session import materialize

ARCHIVE_COLUMNS = ("kafka_partition", "kafka_offset", "kafka_ts", "event_day", *EVENT_FIELDS)
ARCHIVE_SCHEMA = (
    "kafka_partition int, kafka_offset long, kafka_ts timestamp, device_id int, type_id int, event_time long, "
    "temperature double, humidity double, digest binary, event_day date"
)
QUARANTINE_SCHEMA = "kafka_partition int, kafka_offset long, kafka_ts timestamp, reason string, value string"
POSITION = ["kafka_partition", "kafka_offset"]
# Up to so many days of a load are listed to pick the archive's partitions; beyond it all are compared.
LISTED_DAYS = 2_000


def first_deliveries(decoded: DataFrame) -> DataFrame:
    """One row for each digest: the delivery that arrived first."""
    row = F.struct(*[c for c in decoded.columns if c != "digest"])
    arrival = F.struct("kafka_ts", *POSITION)
    return decoded.groupBy("digest").agg(F.min_by(row, arrival).alias("first")).select("digest", "first.*")


def add_to_archive(records: DataFrame, archive: str, quarantine: str) -> DataFrame:
    """Add the readings of ``records`` to the table at ``archive``, and return the whole table.

    Readings already there are left as they are, so loading records again, or
    after a stop half-way, changes nothing; loads should come in order of arrival.
    Records whose value is not one JSON object go to ``quarantine`` with the
    reason. Both tables are created if absent. Only one load may run at a time.
    """
    spark = records.sparkSession
    decoded = decode.with_decoded_events(records.select(*POSITION, "kafka_ts", "value"))
    usable = F.when(fits_timestamp("event_time"), F.col("event_time"))
    # Decoded once; the text is kept only where it is needed again.
    stored = materialize(
        decoded.select(
            *POSITION,
            "kafka_ts",
            *EVENT_FIELDS,
            "ok",
            F.when(F.col("ok"), F.unhex(F.sha2("value", 256))).alias("digest"),
            F.when(~F.col("ok"), F.col("value")).alias("value"),
            utc_date_of_ms(usable).alias("event_day"),
        ),
        "decoded-records",
    )

    fresh = first_deliveries(stored.where("ok").drop("ok", "value"))
    if not is_absent(spark, archive):
        known = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive)
        days = [r[0] for r in stored.where("ok").select("event_day").distinct().limit(LISTED_DAYS + 1).collect()]
        if len(days) <= LISTED_DAYS:
            known = known.where(F.col("event_day").isin([d for d in days if d]) | F.col("event_day").isNull())
        fresh = fresh.join(known.select("digest"), "digest", "left_anti")
    # Rebalancing gathers a day's rows in few files, and splits days that are too large for one.
    fresh.hint("rebalance", "event_day").write.mode("append").partitionBy("event_day").parquet(archive)

    rejected = stored.where("NOT ok").select(
        *POSITION, "kafka_ts", decode.quarantine_reason(F.col("value"), decode.parse_single_json(records, F.col("value"))).alias("reason"), "value"
    )
    if not is_absent(spark, quarantine):
        rejected = rejected.join(spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).select(*POSITION), POSITION, "left_anti")
    rejected.write.mode("append").parquet(quarantine)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(*ARCHIVE_COLUMNS)
