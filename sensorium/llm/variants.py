"""Spelling variants: words one letter apart, grouped under the commonest form.

Two words that differ by one edit share most of their letter pairs (bigrams). Of the
few rarest bigrams of a word, its prefix, two that do not overlap are chosen as its
pivots; a single edit leaves one of them whole. Pivots are looked up among the
prefixes of the other words, and only where their position allows it: the edit
lies to one side of the surviving bigram, so on the other side the word is
unchanged, and so it is beyond the other pivot. Pairs found this way are verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.shared import small_side, whole_text
from sensorium.session import materialize

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 7
MIN_COUNT = 2
# A form must be this much commoner than its variant.
TIMES = 10
# An edit spoils two bigrams of a word at most, so the three rarest hold one that survives.
PREFIX = 3
# So many letters beyond the other pivot are looked up as well, as far as the word has them.
BEYOND = (0, 1, 3)
APART = 1.5
# Bigrams are counted in so many cells, whatever the alphabet; pairs of Latin-1 letters have one each.
CELLS = 1 << 16


def document_words(docs: DataFrame, least: int = MIN_LETTERS) -> DataFrame:
    """doc_id, word: every run of at least ``least`` letters in each text, with A-Z as a-z."""
    runs = F.regexp_extract_all(whole_text(docs["text"]), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", CAPITALS, SMALL).alias("word"))


def bigram_counts(words: DataFrame) -> np.ndarray:
    """How often each bigram cell occurs in all rows of ``words`` (word).

    There are ``CELLS`` numbers, however many words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            codes = np.frombuffer("\n".join(batch.column(0).to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64)
            whole = (codes[:-1] != 10) & (codes[1:] != 10)
            counts += np.bincount((codes[:-1][whole] * 256 + codes[1:][whole]) % CELLS, minlength=CELLS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    found = words.select("word").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(CELLS, np.int64)
    for cell, n in found:
        counts[cell] = n
    return counts


def prefix_bigrams(word: str, ranks: list[int]) -> list[tuple[int, int]]:
    """(order, position) of a word's rarest bigrams, rarest first.

    An edit can put two further copies of a repeated bigram before the one that
    survives, so copies of the last bigram count up to two places beyond ``PREFIX``.
    """
    codes = [*map(ord, word)]
    # The order of a bigram: its cell's rank, then its letters.
    grams = sorted((ranks[(a * 256 + b) % CELLS] << 42 | a << 21 | b, at) for at, (a, b) in enumerate(zip(codes, codes[1:], strict=False)))
    last = grams[PREFIX - 1][0]
    return [gram for k, gram in enumerate(grams[: PREFIX + 2]) if k < PREFIX or gram[0] == last]


def pivots(places: list[tuple[int, float]]) -> tuple[int, int]:
    """The positions of the two bigrams to look up, from at least three (position, price).

    They must not overlap, and the sum of their prices and of ``APART`` for each
    letter from one to the other is least: rare bigrams close to each other leave the
    most letters known. Dynamic programming from left to right keeps the best first
    bigram that ended before the present one begins, and the best pair so far.
    """
    first, best, waiting = None, None, []
    for at, price in sorted(places):
        waiting.append((price - APART * at, at))
        while waiting[0][1] + 2 <= at:
            ended = waiting.pop(0)
            first = ended if first is None else min(first, ended)
        if first is not None:
            pair = (first[0] + price + APART * at, first[1], at)
            best = pair if best is None else min(best, pair)
    return best[1:]


def sides(word: str, at: int) -> Iterator[tuple[str, int, str]]:
    """What is unchanged if an edit spares the bigram at ``at``: (direction, letters beyond, text).

    The word up to the bigram's end and the last letters, or the word from the
    bigram on and the first letters, for each number of letters in ``BEYOND``.
    """
    for k in BEYOND:
        if k <= len(word) - at - 2:
            yield "<", k, f"<{k}{word[: at + 2]}{word[len(word) - k :]}"
        if k <= at:
            yield ">", k, f">{k}{word[at:]}{word[:k]}"


def filed_words(words: DataFrame) -> DataFrame:
    """Every word of ``words`` (word, n) under all that the bigrams of its prefix allow to be unchanged.

    Returns side (a hash of the unchanged text), word, n, last (the order of the
    prefix's last bigram) and asks: whether other words are looked up there. An edit
    is to the right of both pivots, to the left of both, or between their outer ends.
    """
    shared = words.sparkSession.sparkContext.broadcast(bigram_counts(words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.empty(CELLS, np.int64)
        ranks[np.argsort(shared.value, kind="stable")] = np.arange(CELLS)
        prices, ranks = np.log(np.sort(shared.value) + 1.0).tolist(), ranks.tolist()
        for batch in batches:
            rows = []
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                grams = prefix_bigrams(word, ranks)
                last = grams[PREFIX - 1][0]
                a, b = pivots([(at, prices[order >> 42]) for order, at in grams[:PREFIX]])
                right, left = (max(k for k in BEYOND if k <= room) for room in (len(word) - b - 2, a))
                asking = {(a, ">", 0), (b, "<", 0), (a, "<", right), (b, ">", left)}
                for _, at in grams:
                    for direction, k, text in sides(word, at):
                        rows.append((xxhash.xxh64_intdigest(text) - (1 << 63), word, n, last, (at, direction, k) in asking))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["side", "word", "n", "last", "asks"])

    return words.select("word", "n").mapInArrow(run, "side long, word string, n long, last long, asks boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced letter apart: word, n, other, other_n; each pair once.

    ``words`` (word, n) holds distinct words of at least four letters.
    """
    filed = materialize(filed_words(words), "filed-words")
    asking, other = filed.where("asks").alias("a"), filed.alias("b")
    # The word whose prefix ends earlier asks: its surviving pivot lies in the other's prefix.
    meets = F.expr("a.side = b.side AND (a.last < b.last OR a.last = b.last AND a.word < b.word)")
    close = F.expr("abs(length(a.word) - length(b.word)) <= 1 AND levenshtein(a.word, b.word, 1) = 1")
    found = asking.join(other, meets & close)
    return found.select("a.word", "a.n", F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """word, root: where following ``forms`` (word, form) from each word ends. No word may lead back to itself.

    Every turn doubles how far each word has come.
    """
    found = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = found.join(small_side(onward), "root", "left")
        if not moved.where("next IS NOT NULL").limit(1).count():
            return found
        found = materialize(moved.select("word", F.coalesce("next", "root").alias("root")), "word-roots")


def spelling_variants(words: DataFrame, least: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES) -> DataFrame:
    """Each distinct word with the commoner word that it seems to be a spelling of.

    ``words`` has a row for every occurrence of a ``word``; other columns are
    ignored. Words that are NULL, shorter than ``least`` letters or met fewer than
    ``min_count`` times are left out. Returns word, n (its occurrences), n_near (the
    words one edit away), form (the commonest of these, of equally common ones the
    first in code-point order, if it occurs at least ``times`` as often; else NULL),
    form_n, and root (where the forms lead in the end; the word itself without one).
    An empty table gives an empty result.
    """
    if least < 4 or times < 2:
        raise ValueError("words need four letters to have three bigrams, and forms must be commoner than their variants")
    counted = words.where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
    counted = materialize(counted.where(F.col("n") >= min_count), "words")
    pairs = materialize(near_words(counted), "near-words")
    both = pairs.select("word", "other", "other_n").unionByName(
        pairs.select(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    )
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word"))).alias("best")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= times * F.col("n")
    found = materialize(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.word")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(small_side(roots), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
