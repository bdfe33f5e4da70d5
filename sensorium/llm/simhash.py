"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

A fingerprint holds 64 majority votes over the hashes of a text's word shingles.
Fingerprints within the radius agree in some ``BLOCKS - radius`` of ``BLOCKS``
bit blocks, so each is filed once under every such choice of blocks, and only
fingerprints filed together are compared. The comparison stores one bit of up to
64 fingerprints per machine word and adds up differing bits for all of them at
once, with two counters and an overflow mark kept as bit planes; a block of
candidates is given up as soon as all of them exceed the radius, a fingerprint's
own place among them aside.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.components import connected_components
from sensorium.llm.shared import in_slices, map_texts, small_side
from sensorium.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Fingerprints of one file that a task compares at a time; larger files are compared tile by tile.
TILE = 4096
# Files of so few fingerprints are compared together, row by neighbouring row.
SMALL_FILE = 8
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a whole text; 0 for a text without words.

    Words are separated by ASCII white space, A-Z count as a-z, and a text of
    fewer than ``words`` words is one shingle. A bit is set if it is set in more
    than half of the shingles' XXH64 values (seed 42).
    """
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    if len(split) < words:
        split, words = [b" ".join(split)], 1
    shingles = map(b" ".join, zip(*(split[i:] for i in range(words)), strict=False))
    n = len(split) - words + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        octets = hashes[at : at + HASHES_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of its text as BIGINT (two's complement); rows without a doc_id are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return map_texts(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fp long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """(64, ceil(n / 64)) words: word w of plane b holds bit b of values 64w to 64w + 63."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def near(queries: np.ndarray, planes: np.ndarray, n: int, radius: int, own: np.ndarray | None = None) -> np.ndarray:
    """(queries, n) booleans: which of the n sliced values differ in at most ``radius`` bits.

    The count of differing bits is kept as ``radius.bit_length()`` bit planes;
    a value whose count passes the radius is marked in ``over`` and stays so.
    Words of 64 values are dropped once all are over for all queries. ``own`` has
    each query's place if the queries are among the values: it never gets over, so
    it does not keep its word.
    """
    digits = max(1, radius.bit_length())
    shape = (len(queries), planes.shape[1])
    count = [np.zeros(shape, np.uint64) for _ in range(digits)]
    over, passed = np.zeros(shape, np.uint64), np.zeros(shape, np.uint64)
    settled = np.zeros(shape, np.uint64)  # places that need no look: padding and the queries' own
    if n % 64:
        settled[:, -1] = ~np.uint64(0) << np.uint64(n % 64)
    if own is not None:
        settled[np.arange(len(own)), own // 64] |= np.uint64(1) << (own % 64).astype(np.uint64)
    words = np.arange(shape[1])
    for bit in range(64):
        flipped = np.where((queries >> np.uint64(bit)) & np.uint64(1), ~np.uint64(0), np.uint64(0))
        carry = planes[bit][None, :] ^ flipped[:, None]
        for digit in count:
            digit ^= carry
            carry = carry & ~digit
        past = carry
        # The radius is passed when the count equals radius + 1 (or has just overflowed).
        if (radius + 1).bit_length() <= digits:
            equal = ~np.uint64(0)
            for k, digit in enumerate(count):
                equal = equal & (digit if (radius + 1) >> k & 1 else ~digit)
            past = past | equal
        over |= past
        if bit % 8 == 7:
            live = ((over | settled) != ~np.uint64(0)).any(0)
            if not live.all():
                passed[:, words[~live]] = over[:, ~live]
                words, planes, over, settled = words[live], planes[:, live], over[:, live], settled[:, live]
                count = [digit[:, live] for digit in count]
            if not len(words):
                break
    passed[:, words] = over
    found = np.unpackbits(np.ascontiguousarray(~passed).view(np.uint8), axis=1, bitorder="little")
    return found[:, :n].astype(bool)


def links_within(ids: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all ids whose values are linked, one for each id but a set's first.

    Each connected set grows from its first member: the members found last are
    compared with those that are not in a set yet.
    """
    n, planes, a, b = len(ids), bit_planes(values), [ids[:0]], [ids[:0]]
    todo = np.concatenate([near(values[at : at + 256], planes, n, radius, np.arange(at, min(at + 256, n))).sum(1) > 1 for at in range(0, n, 256)])
    for root in np.flatnonzero(todo):
        front = np.array([root]) if todo[root] else ids[:0]
        todo[root] = False
        while len(front):
            hit = np.zeros(n, bool)
            for at in range(0, len(front), 256):
                hit |= near(values[front[at : at + 256]], planes, n, radius, front[at : at + 256]).any(0)
            front = np.flatnonzero(hit & todo)
            todo[front] = False
            a.append(ids[front])
            b.append(np.full(len(front), ids[root]))
    return np.concatenate(a), np.concatenate(b)


def links_in_small_files(ids: np.ndarray, values: np.ndarray, files: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All links inside files of a few neighbouring rows, for all files at once.

    The differences of rows that are k apart are sliced together and compared with 0.
    """
    a, b = [ids[:0]], [ids[:0]]
    for k in range(1, SMALL_FILE):
        left = np.flatnonzero(files[:-k] == files[k:])
        if not len(left):
            break
        apart = values[left] ^ values[left + k]
        hit = left[near(np.zeros(1, np.uint64), bit_planes(apart), len(left), radius)[0]]
        a.append(ids[hit])
        b.append(ids[hit + k])
    return np.concatenate(a), np.concatenate(b)


def fingerprint_links(prints: DataFrame, radius: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect all rows of ``prints`` (id, fp; fp unique) within ``radius`` bits.

    A file of more than ``tile`` fingerprints is cut into tiles, and every pair
    of its tiles is compared in a task's run of its own, so no task holds more
    than two tiles and no pair is left out.
    """
    blocks = radius + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [
        sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select(
        "id", "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("choice", "part")
    ).withColumn("file", F.xxhash64("choice", "part"))
    sizes = materialize(filed.groupBy("file").count().where("count > 1"), "file-sizes")
    tiles = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    met = filed.join(small_side(sizes), "file").withColumn("tiles", tiles).withColumn("own", own)
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("tiles") - 1),
        lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")),
    )
    dealt = met.select("id", "fp", "file", F.explode(pairs).alias("pair")).select("id", "fp", "file", "pair.i", "pair.j")
    key = ["file", "i", "j"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            rows = np.column_stack([batch.column(c).to_numpy() for c in range(5)])
            rows = rows if kept is None else np.concatenate([kept, rows])
            starts = np.flatnonzero(np.r_[True, (rows[1:, 2:] != rows[:-1, 2:]).any(1)])
            yield from compared(rows, starts)
            kept = rows[starts[-1] :]
        if kept is not None:
            yield from compared(kept, np.array([0, len(kept)]))

    def compared(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, values = rows[:, 0].copy(), rows[:, 1].copy().view(np.uint64)
        lengths = np.diff(starts)
        files = np.repeat(np.arange(len(lengths)), lengths)
        few = np.flatnonzero((lengths <= SMALL_FILE)[files])
        found = [links_in_small_files(ids[few], values[few], files[few], radius)]
        for k in np.flatnonzero(lengths > SMALL_FILE):
            own = slice(starts[k], starts[k + 1])
            found.append(links_within(ids[own], values[own], radius))
        for a, b in found:
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    longs = dealt.select("id", "fp", "file", F.col("i").cast("long"), F.col("j").cast("long"))
    return longs.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and the group of documents it is linked with.

    ``docs`` needs ``doc_id`` (unique BIGINT) and ``text``; other columns are
    ignored. Documents whose fingerprints differ in at most ``radius`` bits are
    linked; a group holds all documents reachable over links. Texts without words
    (NULL and empty ones too) have fingerprint 0 and are linked like any other.
    Returns doc_id, fingerprint (16 hex digits), component_id (the least doc_id
    of the group), one row per document; an empty table gives an empty result.
    """
    prints = materialize(fingerprints(docs, words), "fingerprints")
    unique = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("id")), "unique-fingerprints")
    groups = connected_components(fingerprint_links(unique, radius))
    roots = unique.join(groups, unique["id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(roots, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """``docs``, all columns, with one document (the least doc_id) of each group."""
    groups = near_duplicates(docs, words, radius)
    dropped = materialize(groups.where("doc_id <> component_id").select("doc_id"), "dropped-near-duplicates")
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(docs.columns)
