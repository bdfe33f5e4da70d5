"""Periods of event time on a stream, each handed over whole, once, after it has closed.

A windowed streaming query keeps open windows in its state and drops what comes
after the watermark has passed between two micro-batches. For long periods with
very many values, rows are landed by day instead, which costs no state. Once the
stream has caught up, the periods that the greatest time has passed are read back
from their days and summarised with batch operators. So results don't depend on how
the stream was cut into batches. How far periods are closed is the only thing
remembered; rows that come for a closed period later change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.timefns import DAY_MS, floor_ms
from sensorium.streaming import ledger, runner

TIME_MS, EPOCH_DAY = "time_ms", "epoch_day"


def summarise_closed_periods(
    rows: DataFrame,
    folder: str,
    size_ms: int,
    delay_ms: int,
    summarise: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Run over a stream of ``rows`` until caught up; return the results of all periods closed so far.

    ``rows`` carry their time in ``time_ms``, not null. A period closes when its end
    plus ``delay_ms`` is at most the greatest time. ``summarise`` gets the rows of
    whole closed periods and returns rows of ``schema``. Running again with the same
    ``folder`` takes up what has come since.
    """
    spark = rows.sparkSession
    day = F.call_function("div", floor_ms(TIME_MS, DAY_MS), F.lit(DAY_MS)).cast("int")
    by_day = rows.withColumn(EPOCH_DAY, day)
    writer = runner.write_stream(by_day, f"{folder}/landed", f"{folder}/checkpoint").partitionBy(EPOCH_DAY)
    writer.trigger(availableNow=True).start().awaitTermination()

    results = f"{folder}/results"
    closed_before = ledger.last_step(spark, results)
    landed = spark.read.schema(by_day.schema).parquet(f"{folder}/landed")
    if closed_before is not None:  # days that are closed are not read again
        landed = landed.where((F.col(EPOCH_DAY) >= closed_before // DAY_MS) & (F.col(TIME_MS) >= closed_before))
    latest = landed.agg(F.max(TIME_MS)).first()[0]
    if latest is not None:
        closed_now = (latest - delay_ms) // size_ms * size_ms
        if closed_before is None or closed_now > closed_before:
            closed = landed.where((F.col(EPOCH_DAY) <= closed_now // DAY_MS) & (F.col(TIME_MS) < closed_now))
            ledger.add(summarise(closed.drop(EPOCH_DAY)), results, closed_now)
    return ledger.read(spark, results, schema)
