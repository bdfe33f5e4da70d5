"""The prefix trie of a table of conversations.

Conversations that begin with the same turns share them in a trie, so a trainer need
read these turns only once. Every prefix of a conversation has a digest. Most
belong to one conversation only, which a count-min sketch of the digests proves
without moving them: where the estimate is one, the count is one. Such tails are
turned into nodes where they are; only prefixes that may be shared are shuffled
and grouped exactly.

What a node knows of its subtree is a sum over its conversations: each has a turn
from which on it is the least conversation of its nodes, and everything before that
is text that another one already brought.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.shared import small_side, whole_text
from sensorium.session import materialize

# The sketch has two rows of counters, with at least so many for each prefix. The largest
# sketch takes 64 MB; beyond 30 million prefixes more and more of them are shuffled.
COUNTERS_EACH = 8
LEAST_BITS, MOST_BITS = 16, 28
BUCKET = 1 << 15  # counters that Spark's bitmap functions keep in one row
# Conversation ids that are joined into one string before they are hashed.
IDS_TOGETHER = 4096
EMPTY_SHA256 = hashlib.sha256().hexdigest()
PREFIX_SCHEMA = "conv_id long, depth long, a long, b long, parent_a long, parent_b long, before long, upto long, last boolean"


def _halves(digest: bytes) -> tuple[int, int]:
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def prefix_rows(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every prefix of every conversation, the empty one included.

    Returns conv_id, depth (turns in the prefix), its digest (a, b; 0, 0 for the
    empty one), its parent's digest, the words before its last turn and up to its
    end, and whether the conversation ends there. A conversation passes through
    one task as a stream of digests, so its length does not matter.
    """
    role, text = whole_text("role"), whole_text("text")
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    narrow = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("spoken"),
        "turn",
        digest.alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(0).alias("spoken"))
        narrow = narrow.unionByName(ids, allowMissingColumns=True)
    names = [field.split()[0] for field in PREFIX_SCHEMA.split(", ")]
    kinds = [pa.int64()] * 8 + [pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chain = None, b""  # the last row, whose conversation may go on
        for batch in batches:
            rows = []
            for conv_id, digest, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held is None or held[0] != conv_id:
                    if held is not None:
                        rows.append((*held, True))
                    held, chain = (conv_id, 0, 0, 0, 0, 0, 0, 0), bytes(16)
                if digest is not None:
                    rows.append((*held, False))
                    chain = hashlib.blake2b(chain + digest, digest_size=16).digest()
                    held = (conv_id, held[1] + 1, *_halves(chain), held[2], held[3], held[7], held[7] + words)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip((*held, True), kinds, strict=True)], names)

    ordered = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "spoken", "turn", "digest")
    return ordered.select("conv_id", "digest", "words").mapInArrow(run, PREFIX_SCHEMA)


def counters_met_twice(prefixes: DataFrame, bits: int) -> np.ndarray:
    """Count-min sketch of the prefixes' digests, with counters that stop at two: (2, 2**bits / 8) bytes, one bit for each counter above one."""
    counter = lambda half, row: F.col(half).bitwiseAND(F.lit((1 << bits) - 1)) + (row << bits) + 1
    met = prefixes.where("depth > 0").select(F.explode(F.array(counter("a", 0), counter("b", 1))).alias("at"))
    twice = met.groupBy("at").agg(F.count("*").alias("n")).where("n > 1")
    rows = twice.groupBy(F.bitmap_bucket_number("at").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap"))
    sketch = np.zeros(2 << bits - 3, np.uint8)
    for bucket, bitmap in rows.toLocalIterator():
        sketch[(bucket - 1) * BUCKET // 8 :][: BUCKET // 8] = np.frombuffer(bitmap, np.uint8)
    return sketch.reshape(2, -1)


def maybe_shared(a: np.ndarray, b: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether each digest's estimate is above one. The empty prefix counts as shared."""
    mask = sketch.shape[1] * 8 - 1
    found = (a == 0) & (b == 0)
    above = [row[at >> 3] >> (at & 7).astype(np.uint8) & 1 for row, at in zip(sketch, (a & mask, b & mask), strict=True)]
    return found | (above[0] & above[1]).astype(bool)


def screened(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` with ``shared`` and ``parent_shared``: whether more conversations than one may have the prefix or its parent."""
    bits = min(MOST_BITS, max(LEAST_BITS, (COUNTERS_EACH * prefixes.count() - 1).bit_length()))
    sketch = prefixes.sparkSession.sparkContext.broadcast(counters_met_twice(prefixes, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, parent_a, parent_b = (batch.column(c).to_numpy() for c in ("a", "b", "parent_a", "parent_b"))
            flags = [pa.array(maybe_shared(a, b, sketch.value)), pa.array(maybe_shared(parent_a, parent_b, sketch.value))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *flags], [*batch.schema.names, "shared", "parent_shared"])

    return prefixes.mapInArrow(run, f"{PREFIX_SCHEMA}, shared boolean, parent_shared boolean")


def ending_ids(ended: DataFrame) -> DataFrame:
    """a, b, ends_sha256: the SHA-256 of the comma-joined ids, in ascending order, of the conversations ``ended`` (a, b, conv_id) there.

    Ids are joined in bounded stretches first, so even a conversation that makes up
    much of the table reaches the hashing task in few rows, which are read one by one.
    """
    stretch = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("stretch")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    stretches = ended.groupBy("a", "b", stretch).agg(joined)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            rows = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != (a, b):
                    if key is not None:
                        rows.append((*key, running.hexdigest()))
                    key, running = (a, b), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["a", "b", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, running.hexdigest())], ["a", "b", "ends_sha256"])

    ordered = stretches.repartition("a", "b").sortWithinPartitions("a", "b", "stretch")
    return ordered.select("a", "b", "ids").mapInArrow(run, "a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over all conversations.

    ``turns`` needs conv_id, turn (the order, NULL first; turns of equal number are
    taken in a fixed order), role and text; NULL role or text counts as empty, rows
    without a conv_id are left out, and other columns are ignored. ``conversations``
    (conv_id) may name conversations without turns. Each distinct sequence of first
    turns is a node, the empty one too. Returns one row per node:

    * conv_id, the least of the conversations that begin with it, and depth, its turns
    * parent_conv_id, the same of the node one turn shorter (NULL for the empty one)
    * n_convs, n_children, and n_leaves (nodes without children in its subtree)
    * saved_tokens: words in its subtree that need not be read again
    * ends_sha256: of the ids of conversations that end here, ascending and comma-joined

    An empty table gives an empty result.
    """
    prefixes = materialize(prefix_rows(turns, conversations), "prefixes")
    rows = materialize(screened(prefixes), "screened-prefixes")
    own_end = F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(EMPTY_SHA256)

    def single(parent: Column) -> list[Column]:
        one = F.lit(1).cast("long")
        children = F.when(F.col("last"), 0).otherwise(1).cast("long")
        counts = [one.alias("n_convs"), children.alias("n_children"), one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")]
        return [F.col("conv_id"), F.col("depth"), parent.alias("parent_conv_id"), *counts, own_end.alias("ends_sha256")]

    tails = rows.where("NOT shared AND NOT parent_shared").select(*single(F.col("conv_id")))

    # Exact groups. The least conversation of a node stands for it.
    shared = rows.where("shared")
    groups = shared.groupBy("a", "b").agg(F.min("conv_id").alias("least"), F.count("*").alias("n"), F.count_if(~F.col("last")).alias("going_on"))
    groups = materialize(groups.where("n > 1").drop("n"), "shared-prefixes")
    known = shared.join(small_side(groups), ["a", "b"], "left").unionByName(rows.where("NOT shared AND parent_shared"), allowMissingColumns=True)
    known = known.withColumn("least", F.coalesce("least", "conv_id"))

    # Where each conversation last meets a smaller one, and whether it ends in a leaf of its own.
    own = Window.partitionBy("conv_id")
    met = F.max(F.when(F.col("least") < F.col("conv_id"), F.struct("depth", "least", "upto"))).over(own)
    beside = F.bool_or(F.col("last") & ((F.col("least") < F.col("conv_id")) | (F.coalesce("going_on", F.lit(0)) > 0))).over(own)
    facts = materialize(known.withColumn("met", met).withColumn("leaf", ~beside), "prefix-facts")
    parent = F.when(F.col("depth") == F.col("met.depth") + 1, F.col("met.least")).when(F.col("depth") > 0, F.col("conv_id"))
    fringe = facts.where("NOT shared").select(*single(parent))

    nodes = (
        facts.where("shared")
        .groupBy("a", "b")
        .agg(
            F.min(F.struct("conv_id", "depth", parent.alias("parent"))).alias("first"),
            F.count("*").alias("n_convs"),
            F.count_if(~F.col("last") & (F.coalesce("met.depth", F.lit(-1)) <= F.col("depth"))).alias("n_children"),
            F.count_if("leaf").alias("n_leaves"),
            F.sum(F.greatest(F.coalesce("met.upto", F.lit(0)) - F.col("before"), F.lit(0))).alias("saved_tokens"),
        )
        .join(ending_ids(shared.where("last").select("a", "b", "conv_id")), ["a", "b"], "left")
        .select(
            "first.conv_id",
            "first.depth",
            F.col("first.parent").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
        )
    )
    return tails.unionByName(fringe).unionByName(nodes)
