"""Language identification that allows for several languages in one text.

Each language has a distribution over letter trigrams, counted from labelled
texts. A text is taken as a mixture: expectation-maximisation estimates the share
of each language in it, and the set of languages is the one whose likelihood,
less a penalty for each language, is greatest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.shared import in_slices, map_texts, small_side
from sensorium.session import materialize

UNDETERMINED = "und"
# Trigrams are counted in this many cells for each language, whatever the alphabet.
CELLS = 1 << 16
STEPS = 10
MIN_SHARE = 1 / 3  # of a text in its main language, for it to have one
PENALTY = 4.0  # per language, times the logarithm of the number of trigrams


def _letters() -> np.ndarray:
    """For each code point itself if it is a letter, else 0."""
    return np.fromiter((i if chr(i).isalpha() else 0 for i in range(0x110000)), np.uint64, 0x110000)


_cache: list[np.ndarray] = []


def trigrams(text: str | None) -> np.ndarray:
    """The cells of a text's letter trigrams; word ends count as a letter, all else is left out."""
    if not text:
        return np.zeros(0, np.int64)
    if not _cache:
        _cache.append(_letters())
    codes = _cache[0][np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")]
    codes = codes[(codes > 0) | np.r_[True, codes[:-1] > 0]]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    mixed = (a * np.uint64(0x9E3779B1) + b) * np.uint64(0x85EBCA77) + c
    return ((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)).astype(np.int64)[b > 0]


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """lang, cell, n over all rows of ``labelled`` (text, lang)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in in_slices(batches):
            cells: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                cells.setdefault(lang, []).append(trigrams(text))
            for lang, own in cells.items():
                n = np.bincount(np.concatenate(own), minlength=CELLS)
                counts[lang] = counts[lang] + n if lang in counts else n
        for lang, n in counts.items():
            cells = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells), pa.string()), pa.array(cells), pa.array(n[cells])], ["lang", "cell", "n"])

    rows = labelled.where(F.col("lang").isNotNull()).select("text", F.col("lang").cast("string"))
    return map_texts(rows, run, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def language_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram probabilities, (languages, CELLS).

    The table has at most ``CELLS`` numbers for each language, however large the corpus is.
    """
    counts = trigram_counts(labelled).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), CELLS), 0.5)
    table[counts["lang"].map({x: i for i, x in enumerate(langs)}), counts["cell"]] += counts["n"]
    return langs, (table / table.sum(1, keepdims=True)).astype(np.float32)


def mixture(likely: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the rows of ``likely`` in trigrams seen ``n`` times each, and the log-likelihood."""
    shares = np.full(len(likely), 1 / len(likely))
    if len(likely) > 1:
        for _ in range(STEPS):
            joint = shares[:, None] * likely
            shares = joint @ (n / joint.sum(0)) / n.sum()
    return shares, float(n @ np.log(shares @ likely))


def languages_of(text: str | None, langs: list[str], model: np.ndarray) -> list[tuple[str, float]]:
    """The languages of a text with their shares, largest first; none for a text without letters."""
    cells, n = np.unique(trigrams(text), return_counts=True)
    if not len(cells) or not langs:
        return []
    likely, n = model[:, cells].astype(np.float64), n.astype(np.float64)
    order = np.argsort(-mixture(likely, n)[0], kind="stable")
    chosen, best = None, -np.inf
    for size in range(1, len(langs) + 1):
        shares, likelihood = mixture(likely[order[:size]], n)
        value = likelihood - PENALTY * size * np.log(n.sum() + 1)
        if value <= best:
            break
        chosen, best = shares, value
    return sorted(((langs[i], float(s)) for i, s in zip(order, chosen, strict=False)), key=lambda x: -x[1])


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The main language of each whole text, learned from ``labelled`` (text, lang).

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    lang_pred (``und`` for a text that is NULL or has no letter), score (its share
    of the text, 0 for ``und``) and languages (all languages found, by share). An
    empty table gives an empty result.
    """
    langs, model = language_model(labelled)
    shared = docs.sparkSession.sparkContext.broadcast((langs, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = [languages_of(text, *shared.value) for text in batch.column(1).to_pylist()]
            first = [x[0] if x else (UNDETERMINED, 0.0) for x in found]
            columns = [
                batch.column(0),
                pa.array([x[0] for x in first], pa.string()),
                pa.array([min(1.0, x[1]) for x in first], pa.float64()),
                pa.array([[lang for lang, _ in x] for x in found], pa.list_(pa.string())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "languages"])

    schema = "doc_id long, lang_pred string, score double, languages array<string>"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)


def keep_identified(docs: DataFrame, labelled: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``docs``, all columns, without those that have no main language.

    A text without letters is rejected, and one whose main language makes up less than ``min_share``.
    """
    found = identify_languages(docs, labelled)
    rejected = materialize(found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_share)).select("doc_id"), "no-language")
    return docs.join(small_side(rejected), "doc_id", "left_anti").select(docs.columns)
