"""Session-level helpers: where durable intermediate data goes.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables
put them under the folder named by ``spark.checkpoint.dir``: on a cluster that
is shared storage every executor can reach, never a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Rows that a task should read at most of a table whose values are decoded.
ROWS_PER_TASK = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the ``spark.checkpoint.dir`` setting, or from the context's
    checkpoint directory when it was set with ``setCheckpointDir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under :func:`checkpoint_root`."""
    root = checkpoint_root(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def fresh_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/sensorium/{name}-{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` reliably (surviving executor loss) and return it."""
    ensure_context_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Cuts lineage like a reliable checkpoint, in one job, and stores columns
    compactly; later stages and retries after executor loss read the table.
    """
    path = fresh_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df, path: str | None, name: str):
    """Write ``df`` as a new Parquet table at ``path``, or in a fresh folder, and return the stored table."""
    if path is None:
        return materialize(df, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def partitions_to_spread(stored, min_partitions: int | None = None) -> int | None:
    """Into how many partitions the rows of a stored table should be spread; None if its scan has enough.

    There is one for each core at least, and one for every ``ROWS_PER_TASK`` rows, so
    that what a task sorts or aggregates does not grow with the table.
    """
    cores = min_partitions or stored.sparkSession.sparkContext.defaultParallelism
    target = max(cores, -(-stored.count() // ROWS_PER_TASK))  # the count is read from the files' footers
    return None if stored.rdd.getNumPartitions() >= target else target


def spread(df, keys: list[str], min_partitions: int | None = None):
    """Hash-partition the stored table ``df`` on ``keys`` when its scan has too few partitions.

    A scan over few large row groups would leave most cores idle during CPU-heavy
    decoding, and well compressed files give splits of very many rows. Hashing on
    unique keys balances the partitions and is deterministic on retry.
    """
    target = None if df.isStreaming else partitions_to_spread(df, min_partitions)
    return df.repartition(target, *keys) if target else df
