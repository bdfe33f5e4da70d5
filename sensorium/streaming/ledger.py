"""Tables that a stream's steps add to exactly once.

Each step writes its rows to a new folder and then enters that folder, with the
step's number, in the table's ledger. Readers see entered folders only, so rows of
a step that was stopped half-way never show, and nothing is deleted or overwritten
when the step runs again. One job at a time may add to a table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


ENTRY_SCHEMA = "step long, part string"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def entries(spark: SparkSession, table: str) -> DataFrame:
    """The finished steps and their folders."""
    return _stored(spark, f"{table}/ledger", ENTRY_SCHEMA)


def last_step(spark: SparkSession, table: str) -> int | None:
    """The greatest finished step, None before the first."""
    return entries(spark, table).agg({"step": "max"}).first()[0]


def add(rows: DataFrame, table: str, step: int) -> None:
    """Add the rows of one step."""
    part = uuid.uuid4().hex
    rows.write.parquet(f"{table}/rows/part={part}")
    entry = rows.sparkSession.createDataFrame([(step, part)], ENTRY_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{table}/ledger")


def read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of all finished steps."""
    rows = _stored(spark, f"{table}/rows", f"{schema}, part string")
    return rows.join(entries(spark, table).select("part"), "part", "left_semi").drop("part")
