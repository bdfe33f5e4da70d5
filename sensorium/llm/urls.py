"""URL filtering by rules and, beyond them, by the words of a URL.

Host names run words together. A unigram model of the pages' own words splits
them (Viterbi: the most likely split of each name), and multinomial naive Bayes
scores the words of host and path. It learns from the URLs that the rules decide,
but not from the words that the rules themselves name.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.shared import small_side, whole_text
from sensorium.session import materialize

ALLOW, BLOCK = "allow", "block"
# Host and path prefix, with the verdict; the longest rule that fits decides.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
LONGEST_WORD = 20
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a URL that is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits the host or a domain above it, and how the path starts; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def word_counts(pages: DataFrame) -> DataFrame:
    """word, n: the words of a-z in the visible text of all pages."""
    visible = F.regexp_replace(whole_text(pages["html"]), r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = pages.select(F.explode(F.split(F.lower(visible), "[^\\p{L}]+")).alias("word"))
    return words.where(F.col("word").rlike(f"^[a-z]{{1,{LONGEST_WORD}}}$")).groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, arcs: list[tuple[int, int, float]], unknown: float) -> list[str]:
    """The most likely words of ``name``; ``arcs`` are its known words (start, length, log-probability).

    A stretch of unknown letters counts as ``unknown`` and a tenth for each letter.
    """
    letter = math.log(0.1)
    starting: dict[int, list[tuple[int, float]]] = {}
    for start, length, value in arcs:
        starting.setdefault(start, []).append((length, value))
    # best[i]: value, start of the last word and whether that is unknown, for the first i letters
    best: list[tuple[float, int, bool]] = [(0.0, 0, False)] + [(-math.inf, 0, False)] * len(name)
    for i in range(len(name)):
        value, start, open_ended = best[i]
        longer = value + letter + (0 if open_ended else unknown)
        if longer > best[i + 1][0]:
            best[i + 1] = (longer, start if open_ended else i, True)
        for length, gain in starting.get(i, ()):
            if value + gain > best[i + length][0]:
                best[i + length] = (value + gain, i, False)
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """name, words: each distinct name of a-z split into words, by the counts ``words`` (word, n).

    Only the parts of names are looked up, by a join, so the word table is never
    held by one machine.
    """
    total = words.agg(F.sum("n")).first()[0] or 1
    # Parts carry a hash of their name, not the name, so a long one costs no more than its letters.
    names = names.withColumn("id", F.xxhash64("name"))
    cut = F.transform(F.sequence(F.lit(1), F.length("name")), lambda at: F.struct(at.alias("at"), F.substring("name", at, F.lit(LONGEST_WORD)).alias("rest")))
    parts = names.select("id", F.inline(cut)).select("id", "at", "rest", F.explode(F.sequence(F.lit(1), F.length("rest"))).alias("length"))
    known = parts.select("id", "at", "length", F.substring("rest", F.lit(1), F.col("length")).alias("word")).join(words, "word")
    arcs = known.groupBy("id").agg(F.collect_list(F.struct((F.col("at") - 1).alias("start"), "length", F.log(F.col("n") / total).alias("value"))).alias("arcs"))
    unknown = -math.log(total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            found = [best_split(name, sorted(tuple(a.values()) for a in arcs or ()), unknown) for name, arcs in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["name", "words"])

    return names.join(arcs, "id", "left").select("name", "arcs").mapInArrow(run, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """A verdict on the URL of every page.

    ``pages`` needs page_id (unique), url and html; other columns are ignored.
    Returns page_id, host, path, rule (the longest that fits, or NULL), verdict
    (``allow`` or ``block``: the rule's, else the classifier's) and score (the
    classifier's log-odds for blocking, NULL where a rule decides). URLs without
    a learned word are judged by how often the rules block; if the rules fit no
    URL of one verdict, the other one holds for all, and ``allow`` without any. An
    empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = materialize(urls.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules)), "urls")

    labels = F.split("host", "[^a-z]+")
    hosts = urls.select("host").distinct()
    names = hosts.select(F.explode(labels).alias("name")).where("name <> ''").distinct()
    split = materialize(segment_names(names, materialize(word_counts(pages), "page-words")), "host-words")
    host_words = (
        hosts.select("host", F.explode(labels).alias("name"))
        .join(small_side(split), "name")
        .groupBy("host")
        .agg(F.flatten(F.collect_list("words")).alias("host_words"))
    )
    host_words = materialize(host_words, "hosts-in-words")

    # Words of the path and the lengths of its numbers.
    path_words = F.transform(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda w: F.when(w.rlike("^[0-9]+$"), F.concat(F.lit("#"), F.length(w))).otherwise(w))
    both = F.concat(F.coalesce("host_words", F.array().cast("array<string>")), path_words)
    # The words that the rules name say no more than the rules, so they judge no other URL.
    named = re.findall(r"[^\W_]+", " ".join(rules).lower())
    tokens = urls.join(small_side(host_words), "host", "left").select("page_id", "rule", F.explode(both).alias("word"))
    tokens = tokens.where((F.col("word") != "") & ~F.col("word").isin(named))

    blocking = F.col("rule").isin([r for r, verdict in rules.items() if verdict == BLOCK])
    ruled = urls.where("rule IS NOT NULL").agg(F.count_if(blocking).alias("block"), F.count_if(~blocking).alias("allow")).first()
    learned = materialize(
        tokens.where("rule IS NOT NULL").groupBy("word").agg(F.count_if(blocking).alias("block"), F.count_if(~blocking).alias("allow")), "url-words"
    )
    sums = learned.agg(F.sum("block").alias("block"), F.sum("allow").alias("allow"), F.count("*").alias("words")).first()
    if ruled["block"] and ruled["allow"]:
        shift = math.log((sums["allow"] + sums["words"]) / (sums["block"] + sums["words"]))
        weights = learned.select("word", (F.log((F.col("block") + 1) / (F.col("allow") + 1)) + shift).alias("weight"))
        scores = tokens.where("rule IS NULL").join(small_side(weights), "word").groupBy("page_id").agg(F.sum("weight").alias("weight"))
        prior = math.log(ruled["block"] / ruled["allow"])
        urls = urls.join(scores, "page_id", "left").withColumn("score", F.coalesce("weight", F.lit(0.0)) + prior)
    else:
        urls = urls.withColumn("score", F.lit(1.0 if ruled["block"] else -1.0))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, said).otherwise(verdict)
    return urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce(verdict, F.when(F.col("score") > 0, BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("score"),
    )
