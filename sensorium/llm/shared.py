"""Small helpers the corpus operators have in common."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.session import materialize

# Largest table, in rows of a few dozen bytes, that is sent whole to every executor.
BROADCAST_ROWS = 500_000
# Texts that a Python process holds as strings at a time.
TEXTS_AT_ONCE = 500
# Size of the batches in which texts go to Python. Every task holds a few of them outside the heap.
BATCH_BYTES = 4 << 20


def whole_text(text: Column | str = "text") -> Column:
    """The text with NULL read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def map_texts(texts: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` over rows that may hold long texts, in batches of ``BATCH_BYTES`` (a setting of the session)."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts.mapInArrow(run, schema)


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches' rows, ``TEXTS_AT_ONCE`` at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``rows`` narrow rows, else as it is.

    A larger table is joined by a shuffle, whose skewed partitions Spark splits.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def number_rows(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Add the gapless position (from 0) of each row in the order of ``order``.

    ``df`` should be a stored table, and ``order`` must identify its rows. Rows
    are sorted by range; each partition numbers its own rows, and the partitions'
    sizes give where each one starts, so no task sees more than its range.
    """
    sorted_rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(sorted_rows.withColumn("row__", F.monotonically_increasing_id()), "numbered")
    stored = stored.withColumn("part__", F.shiftright("row__", 33))
    sizes = stored.groupBy("part__").agg(F.count("*").alias("n__"))  # a row for each partition
    before = Window.orderBy("part__").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part__", F.coalesce(F.sum("n__").over(before), F.lit(0)).alias("start__"))
    position = F.col("start__") + F.col("row__").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(starts), "part__").withColumn(name, position).drop("part__", "row__", "start__")
