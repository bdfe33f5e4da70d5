"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh.

Regular expressions propose spans of each kind, validators (value ranges, digit
counts, the Luhn and mod-97 checksums) confirm them, and words close by raise a
span's score. Kinds whose form alone proves little count only with such words.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.shared import whole_text

NEARBY = 40  # characters on each side in which words count
RAISE = 0.35  # what such a word adds to a score
MIN_SCORE = 0.5
# What stands between the members of a list. They share the words around the list; any
# other word between two matches gives the second one a context of its own.
LISTED = r"[^\p{L}\p{N}\x00]*+(?:(?i:and|or)(?![\p{L}\p{N}])[^\p{L}\p{N}\x00]*+)?+"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def mod97(value: Column) -> Column:
    """The remainder of an account number with its first four characters moved to the end and letters as 10 to 35."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 1 << 20), F.substring(plain, 1, 4))

    def step(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, the score of its form, and words that speak for it."""

    name: str
    pattern: str
    score: float
    words: str


# How many characters an account number (IBAN) has in each country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, countries in IBAN_LENGTHS.items())

# The patterns find what the plain forms in the comments find, leftmost and as long
# as possible, but never try a run of characters twice or recurse over it, so very
# long runs stay cheap.
KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
        r"[A-Za-z0-9.-]+?(?=\.\.|\.?(?![A-Za-z0-9.-]))",
        0.9,
        "mail|write|contact",
    ),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, "ip|address|server|host|login"),
    # [0-9]([ -]?[0-9])+
    Kind("card", r"[0-9](?=[ -]?[0-9])[0-9 -]*?(?<=[0-9])(?![ -]?[0-9])", 0.8, "card|visa|credit|payment"),
    # \+[0-9][ ().0-9-]+[0-9]
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.6, "phone|tel|call|mobile|fax"),
    # As long as the country's numbers are, so that words and numbers after it stay out.
    Kind("iban", rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{IBAN})\b", 0.8, "iban|account|bank|transfer"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.2, "ssn|social|security"),
)
BASE = ("email", "ip", "card", "phone")


def valid(kind: Column, value: Column) -> Column:
    """Whether a proposed span passes the checks of its kind."""
    number = digits(value)
    small = F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    return (
        F.when(kind == "ip", small)
        .when(kind == "card", F.length(number).between(16, 19) & F.call_function("luhn_check", number))
        .when(kind == "phone", F.length(number).between(8, 15))
        .when(kind == "iban", mod97(value) == 1)
        .otherwise(True)
    )


def personal_spans(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """The personal data of each text: doc_id, kind, start, end, value, score.

    ``docs`` needs doc_id (unique) and text; other columns are ignored, and NULL
    or empty texts have no spans. Positions are code points, ``end`` is exclusive.
    An empty table gives an empty result.
    """
    matches = docs.select(
        "doc_id",
        whole_text(docs["text"]).alias("text"),
        *[F.regexp_extract_all(whole_text(docs["text"]), F.lit(k.pattern), F.lit(0)).alias(k.name) for k in kinds],
    )

    def surroundings(spans: Column, span: Column, i: Column) -> Column:
        # Every match has a character at least, so no more than NEARBY matches lie in reach.
        earlier = F.slice(spans, F.greatest(i - NEARBY, F.lit(0)) + 1, F.least(i, F.lit(NEARBY)))
        later = F.slice(spans, i + 2, F.lit(NEARBY))
        hidden = lambda s: F.repeat(F.lit("\0"), F.least(F.length(s["value"]), F.lit(NEARBY)))
        before = F.concat(F.array_join(F.transform(earlier, lambda s: F.concat(s["before"]["tail"], hidden(s))), ""), span["before"]["tail"])
        after = F.concat(span["after"], F.array_join(F.transform(later, lambda s: F.concat(hidden(s), s["after"])), ""))
        return F.concat_ws(
            " ",
            F.regexp_extract(F.right(before, F.lit(NEARBY)), rf"[^\x00]*+(?:\x00++{LISTED})*+$", 0),
            F.regexp_extract(F.left(after, F.lit(NEARBY)), rf"^(?:{LISTED}\x00++)*+[^\x00]*+", 0),
        )

    def proposed(k: Kind) -> Column:
        gaps = F.split("text", k.pattern, -1)  # the text before, between and after the matches
        sides = F.transform(
            gaps, lambda gap: F.struct(F.length(gap).alias("n"), F.left(gap, F.lit(NEARBY)).alias("head"), F.right(gap, F.lit(NEARBY)).alias("tail"))
        )
        after = F.transform(F.slice(sides, 2, F.size(k.name)), lambda side: side["head"])
        zipped = F.arrays_zip(F.col(k.name).alias("value"), F.slice(sides, 1, F.size(k.name)).alias("before"), after.alias("after"))

        def judged(spans: Column) -> Column:
            # Matches that fail their checks only count for the places of the others.
            return F.transform(
                spans,
                lambda span, i: F.struct(
                    (span["before"]["n"] + F.length(span["value"])).alias("n"),
                    span["value"].alias("value"),
                    F.when(valid(F.lit(k.name), span["value"]), F.lower(surroundings(spans, span, i))).alias("nearby"),
                ),
            )

        # Wrapped in a list of one, the matches are found once and not again for each of them.
        spans = F.get(F.transform(F.array(zipped), judged), F.lit(0))
        return F.struct(F.lit(k.name).alias("kind"), F.when(F.size(k.name) > 0, spans).alias("spans"))

    each = F.filter(F.array(*[proposed(k) for k in kinds]), lambda x: x["spans"].isNotNull())
    rows = matches.select("doc_id", F.inline(each)).select("doc_id", "kind", F.posexplode("spans").alias("i", "span"))
    upto = Window.partitionBy("doc_id", "kind").orderBy("i")
    value, kind = F.col("span.value"), F.col("kind")
    end = F.sum("span.n").over(upto)
    nearby = F.col("span.nearby")
    form, words = F.lit(0.0), F.lit(False)
    for k in kinds:
        form = F.when(kind == k.name, F.lit(k.score)).otherwise(form)
        words = F.when(kind == k.name, nearby.rlike(rf"\b(?:{k.words})")).otherwise(words)
    return (
        rows.select("doc_id", "kind", value.alias("value"), end.cast("int").alias("end"), nearby.isNotNull().alias("valid"), F.least(F.lit(1.0), form + F.when(words, RAISE).otherwise(0.0)).alias("score"))
        .where((F.col("score") >= MIN_SCORE) & F.col("valid"))
        .select("doc_id", "kind", (F.col("end") - F.length("value")).alias("start"), "end", "value", "score")
    )


def personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """One row per document: how much personal data it holds, and where.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the spans of
    these four kinds, as ``kind:start:end``, by kind, then start, comma-joined) and
    spans (those of all kinds, joined likewise).
    """
    order = F.array_position(F.array(*[F.lit(k.name) for k in kinds]), F.col("kind")).cast("int")
    found = personal_spans(docs, kinds).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("spans")
    )
    spans = F.coalesce("spans", F.array().cast("array<struct<order:int,start:int,end:int,kind:string>>"))
    joined = lambda some: F.array_join(F.transform(some, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda name: F.size(F.filter("spans", lambda x: x["kind"] == name)).cast("long")
    rows = docs.select("doc_id").join(found, "doc_id", "left").withColumn("spans", spans)
    return rows.select(
        "doc_id",
        *[count(name).alias(f"n_{name}") for name in BASE],
        F.sha2(joined(F.filter("spans", lambda x: x["kind"].isin(*BASE))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
