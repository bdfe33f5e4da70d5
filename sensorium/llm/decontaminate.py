"""Benchmark decontamination with spaced-seed hashing.

A mask lays a fixed pattern over a few neighbouring words and hashes only the
words it selects, so a substituted word at an ignored position leaves the hash as
it was. Hashes of the benchmark and of the documents are joined; around every hit
the two texts are then compared word by word at the offset the hit gives.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.shared import small_side, whole_text
from sensorium.session import materialize

# Selected positions. In any 13 neighbouring words with two of them substituted,
# at least one of these masks fits without touching a substituted word.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
WINDOW = 13
MIN_SHARE = 0.8
# Benchmark texts of fewer words prove nothing against a document that holds them.
PROVING_WORDS = 8
# Benchmark seeds and the bytes of benchmark texts that are sent whole to every executor.
BROADCAST_SEEDS, BROADCAST_BYTES = 2_000_000, 64 << 20
# Hits of so many stretches of ``WINDOW`` words are looked at together.
STRETCHES = 256


def word_list(text: Column) -> Column:
    """Lower-cased runs of letters, marks and digits; punctuation and white space separate them."""
    return F.array_remove(F.split(F.lower(whole_text(text)), r"[^\p{L}\p{M}\p{N}]+"), "")


def short_masks(size: int, min_share: float = MIN_SHARE) -> set[tuple[int, ...]]:
    """Masks of which one fits in a text of ``size`` words whichever words are substituted, as far as ``min_share`` allows.

    The text is cut into two more blocks than words may differ, and each mask leaves
    out as many blocks as words may differ.
    """
    wrong = max(n for n in range(size) if size - n >= min_share * size)
    blocks = min(size, wrong + 2)
    chosen = [[p for p in range(size) if p * blocks // size in kept] for kept in combinations(range(blocks), blocks - wrong)]
    return {tuple(p - places[0] for p in places) for places in chosen}


def seeds(words: Column, masks: Iterable[tuple[int, ...]]) -> Column:
    """(position, hash) of every mask at every position of a word list it fits in whole."""
    none = F.array().cast("array<struct<at:int,seed:bigint>>")

    def of(mask: tuple[int, ...]) -> Column:
        last = F.size(words) - mask[-1] - 1
        chosen = lambda at: F.xxhash64(F.lit(sum(1 << p for p in mask)), *[F.get(words, at + p) for p in mask])
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda at: F.struct(at.alias("at"), chosen(at).alias("seed")))).otherwise(none)

    return F.concat(*[of(mask) for mask in masks])


def best_window(equal: Column, window: Column) -> Column:
    """The largest number of ones among ``window`` neighbouring values of a 0/1 list."""
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("best"), F.lit(0).alias("at"))

    def step(state: Column, one: Column) -> Column:
        leaving = F.when(state["at"] >= window, F.get(equal, state["at"] - window)).otherwise(0)
        now = state["now"] + one - leaving
        return F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"), (state["at"] + 1).alias("at"))

    return F.aggregate(equal, start, step, lambda state: state["best"])


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    masks: tuple[tuple[int, ...], ...] = MASKS,
    window: int = WINDOW,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Documents that hold a passage of a benchmark text, with substituted words allowed.

    A document overlaps a benchmark text if, at one offset, at least ``min_share``
    of ``window`` neighbouring words are equal (of the whole text if it is
    shorter). ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Texts that are NULL or without words overlap nothing.
    Benchmark texts shorter than ``window`` get masks for their length. Returns
    doc_id, item_id, matched_words (the best window's equal words) and position (the
    document's word where the benchmark text would begin), one row per overlapping
    pair; equal benchmark texts each get theirs. Without documents or benchmark
    texts the result is empty.
    """
    items = benchmark.select("item_id", word_list(benchmark["text"]).alias("item_words"))
    items = materialize(items.where(F.size("item_words") > 0).withColumn("passage", F.xxhash64("item_words")), "benchmark-items")
    passages = materialize(items.select("passage", "item_words").distinct(), "benchmark-passages")
    size = F.size("item_words")
    short = {r["n"]: short_masks(r["n"], min_share) for r in passages.where(size < window).select(size.alias("n")).distinct().collect()}
    own = seeds(F.col("item_words"), masks)
    for n, fitting in short.items():
        own = F.when(size == n, seeds(F.col("item_words"), fitting)).otherwise(own)
    wanted = passages.select("passage", F.inline(own)).select(
        "passage", F.col("at").alias("item_at"), "seed"
    )
    words = docs.select("doc_id", word_list(docs["text"]).alias("words"))
    # A stretch of a copied passage is looked at once, however many seeds it holds.
    hits = (
        words.select("doc_id", F.inline(seeds(F.col("words"), dict.fromkeys([*masks, *(m for fitting in short.values() for m in fitting)]))))
        .join(small_side(wanted, BROADCAST_SEEDS), "seed")
        .select("doc_id", "passage", (F.col("at") - F.col("item_at")).alias("position"), F.expr(f"int(at div {window})").alias("stretch"))
        .distinct()
    )
    hits = materialize(hits, "benchmark-hits")
    by_doc = materialize(
        hits.groupBy("doc_id", F.expr(f"stretch div {STRETCHES}")).agg(F.collect_list(F.struct("passage", "position", "stretch")).alias("hits")).select("doc_id", "hits"),
        "hit-documents",
    )
    hit_docs = docs.select("doc_id", "text").join(small_side(hits.select("doc_id").distinct()), "doc_id", "left_semi")

    def around(words: Column) -> Column:
        """The words near each hit, as far as the passage would reach; ``start`` is their place in the document."""

        def cut(hit: Column) -> Column:
            start = F.greatest(hit["position"], (hit["stretch"] - 1) * window, F.lit(0))
            near = F.slice(words, start + 1, (hit["stretch"] + 2) * window - start)
            return F.struct(hit["passage"].alias("passage"), hit["position"].alias("position"), start.alias("start"), near.alias("theirs"))

        return F.transform("hits", cut)

    # Wrapped in a list of one, a text is split once and not again for each of its hits.
    once = F.get(F.transform(F.array(word_list(F.col("text"))), around), F.lit(0))
    bytes_held = passages.agg(F.sum(F.octet_length(F.array_join("item_words", " ")))).first()[0] or 0
    met = hit_docs.join(by_doc, "doc_id").select("doc_id", F.inline(once)).join(
        F.broadcast(passages) if bytes_held <= BROADCAST_BYTES else passages, "passage"
    )
    ours = F.slice("item_words", F.col("start") - F.col("position") + 1, F.size("theirs"))
    equal = F.zip_with("theirs", ours, lambda a, b: F.coalesce(a == b, F.lit(False)).cast("int"))
    size = F.least(F.lit(window), F.size("item_words"))
    matched = met.select("doc_id", "passage", "position", size.alias("size"), equal.alias("equal")).withColumn(
        "matched_words", best_window(F.col("equal"), F.col("size"))
    )
    best = (
        matched.where(F.col("matched_words") >= F.lit(min_share) * F.col("size"))
        .groupBy("doc_id", "passage")
        .agg(F.max(F.struct("matched_words", (-F.col("position")).alias("back"))).alias("best"))
    )
    return best.join(small_side(items.select("passage", "item_id")), "passage").select(
        "doc_id", "item_id", F.col("best.matched_words").alias("matched_words"), (-F.col("best.back")).alias("position")
    )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document that overlaps the benchmark: doc_id, n_items, matched_words, item_id (of the best overlap)."""
    best = F.max(F.struct("matched_words", (-F.col("item_id")).alias("back")))
    return (
        benchmark_overlaps(docs, benchmark)
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_items"), best.alias("best"))
        .select("doc_id", "n_items", F.col("best.matched_words").alias("matched_words"), (-F.col("best.back")).alias("item_id"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, proving_words: int = PROVING_WORDS) -> DataFrame:
    """``docs``, all columns, without the documents that overlap the benchmark.

    Benchmark texts of fewer than ``proving_words`` words cost no document its place.
    """
    proving = benchmark.where(F.size(word_list(benchmark["text"])) >= proving_words)
    found = materialize(benchmark_overlaps(docs, proving).select("doc_id").distinct(), "contaminated")
    return docs.join(small_side(found), "doc_id", "left_anti").select(docs.columns)
