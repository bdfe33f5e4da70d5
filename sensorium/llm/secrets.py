"""Secrets in texts, found by the parts of a credential that stand together.

Some forms prove a secret by themselves: a value assigned to a word like
``password``, a cloud access id, a long run of hex digits. Others prove nothing
alone: a login name, a short password, an opaque token or a service address. Such a
weak part is reported only if a part that completes it stands close by in the same
scope (a stretch of text without a blank line): a secret is completed by an access
id, a login or an address, and these by a secret. Weak parts meet their
counterparts in an interval join over cells of text, so no document is ever
gathered in one place to be searched.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.llm.shared import in_slices, map_texts, whole_text
from sensorium.session import materialize

REACH = 200  # characters between two parts that may still belong together
SECRET, ACCESS, ENDPOINT = "secret", "access", "endpoint"
BLANK_LINE = re.compile(r"\n[ \t\r]*\n")


@dataclass(frozen=True)
class Part:
    """A part of a credential: its pattern, its role, and whether its form alone proves it.

    ``least`` is the least length of the pattern's last group, or of the whole match without one.
    """

    name: str
    role: str
    pattern: str
    least: int
    certain: bool = False


# In the order in which they are listed where they start together. Of weak parts that
# overlap, the first kind counts, and none counts that overlaps a certain one.
PARTS = (
    Part("assign", SECRET, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    Part("access", ACCESS, r"AKIA[A-Z0-9]+", 20, True),
    Part("hex", SECRET, r"(?<![0-9a-f])[0-9a-f]{24,}", 24, True),
    Part("endpoint", ENDPOINT, r"""\b(?:[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+|(?i:host|server|endpoint)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]+)""", 6),
    Part("login", ACCESS, r"""\b(?i:user_?(?:name|id)?|login|client_?id|account_?id|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 3),
    Part("phrase", SECRET, r"""\b(?i:pass(?:word|wd|phrase)?|pwd|pin|auth|credentials?)["']?\x20*[:=]\x20*["']?([^\s"']+)""", 4),
    Part("opaque", SECRET, r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}", 16),
)
MIXED = (re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[0-9]"))


def parts_of(text: str, kinds: tuple[Part, ...], patterns: list[re.Pattern]) -> list[tuple[int, int, int]]:
    """(start, end, kind) of the parts in a text; each kind's matches are leftmost and never tried again."""
    found: list[tuple[int, int, int]] = []
    taken: list[tuple[int, int]] = []  # sorted, apart from each other
    for certain in (True, False):
        for k, (kind, pattern) in enumerate(zip(kinds, patterns, strict=True)):
            if kind.certain != certain:
                continue
            new = []
            for match in pattern.finditer(text):
                start, end = match.span()
                if end - match.start(pattern.groups) < kind.least:
                    continue
                if not certain:
                    at = bisect_left(taken, (end,))
                    if at and taken[at - 1][1] > start:
                        continue
                    if kind.name == "opaque" and not all(form.search(text, start, end) for form in MIXED):
                        continue
                new.append((start, end, k))
            found += new
            if not certain:
                taken = sorted(taken + [span[:2] for span in new])
        if certain:
            for start, end, _ in sorted(found):
                if taken and start <= taken[-1][1]:
                    taken[-1] = (taken[-1][0], max(end, taken[-1][1]))
                else:
                    taken.append((start, end))
    return found


def credential_parts(docs: DataFrame, kinds: tuple[Part, ...] = PARTS) -> DataFrame:
    """All parts of credentials in each text: doc_id, scope, kind (its number), start, end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [re.compile(kind.pattern, re.ASCII) for kind in kinds]
        for batch in in_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = parts_of(text, kinds, patterns)
                breaks = [m.start() for m in BLANK_LINE.finditer(text)] if found else []
                rows += [(doc_id, bisect_right(breaks, start), k, start, end) for start, end, k in found]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds_of = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds_of, strict=True)], ["doc_id", "scope", "kind", "start", "end"]
            )

    texts = docs.select(F.col("doc_id").cast("long"), whole_text(docs["text"]).alias("text"))
    return map_texts(texts, run, "doc_id long, scope int, kind int, start int, end int")


def _one_of(kinds: tuple[Part, ...], test) -> Column:
    return F.col("kind").isin([k for k, kind in enumerate(kinds) if test(kind)])


def secret_spans(docs: DataFrame, kinds: tuple[Part, ...] = PARTS, reach: int = REACH) -> DataFrame:
    """Where each text holds secrets: doc_id, kind, start, end, one row per span.

    ``docs`` needs doc_id (unique) and text; other columns are ignored, and NULL or
    empty texts have no spans. Positions are code points, ``end`` is exclusive.
    Weak parts are included only where their counterpart is at most ``reach``
    characters away in the same scope. An empty table gives an empty result.
    """
    parts = materialize(credential_parts(docs, kinds), "credential-parts")
    certain = _one_of(kinds, lambda kind: kind.certain)
    secret = _one_of(kinds, lambda kind: kind.role == SECRET)
    # Every part is filed in the cells it covers, and a weak one asks in those within its reach.
    # A cell holds few parts, however many a text has.
    cells = lambda margin: F.explode(F.expr(f"sequence((start - {margin}) div {reach}, (end + {margin}) div {reach})"))
    asking = parts.where(~certain).withColumn("secret", secret).withColumn("cell", cells(reach)).alias("a")
    filed = parts.withColumn("secret", secret).withColumn("cell", cells(0)).alias("b")
    completes = (
        F.expr("a.doc_id = b.doc_id AND a.scope = b.scope AND a.cell = b.cell AND a.secret <> b.secret")
        & F.expr(f"b.start <= a.end + {reach} AND a.start <= b.end + {reach}")
    )
    linked = asking.join(filed, completes, "left_semi").select("doc_id", "kind", "start", "end").distinct()
    names = F.array(*[F.lit(kind.name) for kind in kinds])
    spans = parts.where(certain).select("doc_id", "kind", "start", "end").unionByName(linked)
    return spans.select("doc_id", F.get(names, F.col("kind")).alias("kind"), "start", "end")


def secrets(docs: DataFrame, kinds: tuple[Part, ...] = PARTS) -> DataFrame:
    """One row per document: how many secrets it holds, and where.

    Returns doc_id, the number of each certain kind (``n_assign``, ``n_access``,
    ``n_hex``), base_sha256 (of the spans of these kinds, as ``kind:start:end``, by
    start, then kind, comma-joined) and spans (all spans, joined likewise).
    """
    order = F.array_position(F.array(*[F.lit(kind.name) for kind in kinds]), F.col("kind")).cast("int")
    found = secret_spans(docs, kinds).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "end", "kind"))).alias("spans")
    )
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>"))
    base = [kind.name for kind in kinds if kind.certain]
    joined = lambda some: F.array_join(F.transform(some, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda x: x["kind"] == name)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long")).join(found, "doc_id", "left").withColumn("spans", spans)
    return rows.select(
        "doc_id",
        *[count(name).alias(f"n_{name}") for name in base],
        F.sha2(joined(F.filter("spans", lambda x: x["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
