"""Language-model scoring with Katz backoff over word pairs.

A pair seen in training gets its count, discounted by Good-Turing, over the count
of its first word. What the discounts free goes to the words not seen after it, in
proportion to their own discounted probability; the backoff weight of each context
makes the probabilities of all words, with one place for unseen ones, add up to 1.
Counts and probabilities are tables partitioned by their words; a text's score is
the sum over its tokens, each looked up as a pair and, failing that, as a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.shared import whole_text
from sensorium.session import materialize

DISCOUNTED = 5  # counts above this are taken as they are
BASE_COUNT = 0.1  # added to every count of the plain word model
BEGIN, END = "", " "  # no word is empty or white space


def word_pairs(docs: DataFrame, training: Column) -> DataFrame:
    """doc_id, training, and the tokens of each text with the one before: prev, word.

    Words are separated by ASCII white space, with A-Z as a-z; each text begins
    after ``BEGIN`` and closes with ``END``. Tokens are stored as 64-bit hashes.
    """
    lowered = F.translate(whole_text(docs["text"]), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lowered, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    hashes = F.transform(F.concat(words, F.array(F.lit(END))), lambda w: F.xxhash64(w))
    before = F.concat(F.array(F.xxhash64(F.lit(BEGIN))), F.slice("words", 1, F.size("words") - 1))
    return docs.select("doc_id", training.alias("training"), hashes.alias("words")).select(
        "doc_id", "training", F.inline(F.arrays_zip(before.alias("prev"), F.col("words").alias("word")))
    )


def good_turing(of_counts: dict[int, int], upto: int = DISCOUNTED) -> list[float]:
    """Discount factors of the counts 1 to ``upto``, from how many entries have each count.

    Where too few entries make the estimate useless, half an occurrence is taken off instead.
    """
    n = lambda r: of_counts.get(r, 0)
    common = (upto + 1) * n(upto + 1) / n(1) if n(1) else 1.0
    factors = []
    for r in range(1, upto + 1):
        ratio = (r + 1) * n(r + 1) / (r * n(r)) if n(r) else 0.0
        factor = (ratio - common) / (1 - common) if common < 1 else 0.0
        factors.append(factor)
    if all(0 < f < 1 for f in factors):
        return factors
    return [(r - 0.5) / r for r in range(1, upto + 1)]


def discounts(table: DataFrame, count: str) -> Column:
    """The discounted value of ``count``, with factors learned from ``table``."""
    few = table.where(F.col(count).between(1, DISCOUNTED + 1)).groupBy(count).agg(F.count("*").alias("n")).collect()
    factors = good_turing({r[count]: r["n"] for r in few})
    factor = F.lit(1.0)
    for r, value in enumerate(factors, 1):
        factor = F.when(F.col(count) == r, value).otherwise(factor)
    return F.col(count) * factor


def pair_model(pairs: DataFrame) -> tuple[DataFrame, int]:
    """For every pair of tokens in ``pairs`` its log10 probability and that of its word in the plain model.

    Returns (prev, word, score, base_score, known) and the number of training tokens.
    """
    types = materialize(pairs.groupBy("prev", "word").agg(F.count_if("training").alias("n")), "pair-counts")
    words = materialize(types.groupBy("word").agg(F.sum("n").alias("word_n")), "word-counts")
    size = words.agg(F.coalesce(F.sum("word_n"), F.lit(0)).alias("n"), F.count_if(F.col("word_n") > 0).alias("v")).first()
    total, distinct = size["n"], size["v"]

    # Words: the mass that discounting frees is the probability of all unseen words together.
    words = words.withColumn("own", discounts(words, "word_n") / max(total, 1))
    seen = words.agg(F.sum("own")).first()[0] or 0.0
    base = F.log10((F.col("word_n") + BASE_COUNT) / (total + BASE_COUNT * (distinct + 1)))
    words = words.select("word", "word_n", F.when(F.col("word_n") > 0, F.col("own")).otherwise(max(1 - seen, 1e-12)).alias("own"), base.alias("base_score"))

    joined = materialize(types.withColumn("kept", discounts(types, "n")).join(words, "word"), "pair-words")
    sums = joined.where("n > 0").groupBy("prev").agg(F.sum("n").alias("all"), F.sum("kept").alias("kept_all"), F.sum("own").alias("own_all"))
    # A context none of whose counts are discounted gets one more occurrence, for what may follow it unseen.
    whole = F.col("all") + F.when(F.col("kept_all") > F.col("all") - 1e-9, 1).otherwise(0)
    contexts = sums.select("prev", whole.alias("whole"), ((1 - F.col("kept_all") / whole) / F.greatest(1 - F.col("own_all"), F.lit(1e-12))).alias("backoff"))
    chance = F.when(F.col("n") > 0, F.col("kept") / F.col("whole")).otherwise(F.coalesce("backoff", F.lit(1.0)) * F.col("own"))
    model = joined.join(contexts, "prev", "left").select("prev", "word", F.log10(chance).alias("score"), "base_score", (F.col("word_n") > 0).alias("known"))
    return materialize(model, "pair-model"), total


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """The log10 probability of each whole text under a model of the texts where ``training`` holds.

    ``docs`` needs doc_id (unique) and text (NULL counts as empty: its end is its
    only token); other columns are ignored. Returns doc_id, held_out, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (the plain word
    model with 0.1 added to each count) and score. Without training texts every
    token is unseen; an empty table gives an empty result.
    """
    pairs = word_pairs(docs, training)
    model, total = pair_model(pairs)
    return (
        pairs.join(model, ["prev", "word"])
        .groupBy("doc_id", "training")
        .agg(
            F.count("*").alias("n_tokens"),
            F.count_if("known").alias("n_known"),
            F.sum("base_score").alias("base_score"),
            F.sum("score").alias("score"),
        )
        .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )
