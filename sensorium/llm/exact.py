"""Exact deduplication that no crowd of copies can overload.

A text whose digest occurs once has no copy and is settled without moving it.
The others are combined in three steps: each map task folds its own copies,
groups salted by document fold what the tasks found, and the salts' winners
are folded globally. Every step groups on the text itself beside its digest,
so two texts that merely share a digest never become one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.shared import small_side, whole_text
from sensorium.session import materialize

# Parts that the copies of one text are dealt to before they meet.
SALTS = 64


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """Each document with the one that stands for all documents of equal text.

    ``docs`` needs ``doc_id`` (unique) and ``text`` (NULL counts as empty); other
    columns are ignored. Returns doc_id, keep_id (the largest doc_id of that
    text), group_size, kept and digest, one row per document. An empty table
    gives an empty result.
    """
    texts = docs.select("doc_id", whole_text(docs["text"]).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    counts = texts.select("digest").groupBy("digest").count()
    repeated = small_side(materialize(counts.where("count > 1").select("digest"), "repeated-digests"))
    single = texts.join(repeated, "digest", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    copies = texts.join(repeated, "digest", "left_semi")
    salted = (
        copies.groupBy("digest", "text", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    )
    # Stored first: a join that need not wait for a grouping can have its crowded partitions split.
    winners = materialize(
        salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size")), "copied-texts"
    )
    settled = copies.join(winners, ["digest", "text"]).select("doc_id", "keep_id", "group_size", "digest")
    return single.unionByName(settled).withColumn("kept", F.col("doc_id") == F.col("keep_id"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs``, all columns, with one document (the largest doc_id) of each text."""
    dropped = materialize(copy_groups(docs).where(~F.col("kept")).select("doc_id"), "dropped-copies")
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)
