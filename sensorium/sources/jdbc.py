"""The device-type dimension in a relational database, read over JDBC.

The lookup source is re-read whenever a job plans a batch, so renames and new
types reach readings processed later; it is never cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_options(url: str, table: str, user: str | None, password: str | None, driver: str) -> dict:
    opts = {"url": url, "dbtable": table, "driver": driver}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    return opts


def read_dimension(
    spark: SparkSession,
    url: str,
    table: str = "device_types",
    user: str | None = None,
    password: str | None = None,
    driver: str = "org.postgresql.Driver",
) -> DataFrame:
    """The stored dimension as (id INT, type_name STRING), values unchanged."""
    df = spark.read.format("jdbc").options(**jdbc_options(url, table, user, password, driver)).load()
    return df.select(F.col("id").cast("int").alias("id"), F.col("type_name").cast("string"))


def write_dimension(dimension: DataFrame, url: str, table: str, user=None, password=None,
                    driver: str = "org.postgresql.Driver", mode: str = "append") -> None:
    dimension.write.format("jdbc").options(**jdbc_options(url, table, user, password, driver)).mode(mode).save()
