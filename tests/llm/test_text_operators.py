import hashlib
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from sensorium.llm import decontaminate, language, personal, shards, urls

PASSAGE = "in spring the old mill by the river grinds barley for seven villages and a monastery on the hill"


def test_benchmark_passages_are_found_despite_substitutions(spark, odd_docs):
    words = PASSAGE.split()
    changed = [*words]
    changed[3], changed[9], changed[15] = "new", "wheat", "castle"
    scattered = [w if i % 3 else "other" for i, w in enumerate(words)]
    texts = [f"x y {PASSAGE.upper()}, z", " ".join(changed), " ".join(scattered), " ".join(words[:9]), "unrelated words " * 50, " ".join(words[2:])]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "too short"), (4, PASSAGE), (None, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_overlaps(docs, benchmark).collect()}
    assert set(found) == {(d, i) for d in (100, 101, 105) for i in (1, 4)}
    assert (found[100, 1].position, found[105, 1].position) == (2, -2)
    assert decontaminate.contaminated(odd_docs, benchmark).count() == 0
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()) == [102, 103, 104]
    assert decontaminate.drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_short_benchmark_texts_are_found_with_every_allowed_substitution(spark):
    items = [(n, [f"w{n}x{i}" for i in range(n)]) for n in range(1, 13)]
    docs, expected = [], set()
    for n, words in items:
        allowed = n // 5
        for wrong in [*combinations(range(n), allowed), tuple(range(allowed + 1))]:
            if len(wrong) == allowed:
                expected.add((len(docs), n))
            docs.append((len(docs), " ".join(["before", *("other" if i in wrong else w for i, w in enumerate(words)), "after"])))
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items], "item_id long, text string")
    found = decontaminate.benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    assert {r.position for r in found} == {1}


def plain_overlap(words, item):
    """The most equal words in a window at one offset, and the least such offset; none below four fifths."""
    size, best = min(13, len(item)), None
    for position in range(-len(item) + 1, len(words)):
        equal = [0 <= position + i < len(words) and words[position + i] == w for i, w in enumerate(item)]
        most = max(sum(equal[i : i + size]) for i in range(len(item) - size + 1))
        if most >= 0.8 * size and (best is None or most > best[0]):
            best = (most, position)
    return best


def test_overlaps_match_every_offset(spark):
    random.seed(6)
    items = [[f"w{random.randrange(9)}" for _ in range(n)] for n in (1, 2, 9, 13, 14, 40, 90)]
    docs = []
    for _ in range(60):
        item = random.choice(items)
        start = random.randrange(len(item))
        copied = [w if random.random() < 0.9 else "x" for w in item[start:]]
        docs.append([f"v{random.randrange(40)}" for _ in range(random.randrange(60))] + copied + ["w1"] * random.randrange(3))
    expected = {(d, i): plain_overlap(words, item) for d, words in enumerate(docs) for i, item in enumerate(items)}
    found = decontaminate.benchmark_overlaps(
        spark.createDataFrame([(d, " ".join(words)) for d, words in enumerate(docs)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id): (r.matched_words, r.position) for r in found} == {k: v for k, v in expected.items() if v}


def test_a_benchmark_text_of_one_word_costs_no_document(spark):
    docs = spark.createDataFrame([(1, "the " * 50_000), (2, "other words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "the"), (2, "of the")], "item_id long, text string")
    assert [(r.doc_id, r.n_items, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()] == [(1, 1, 1)]
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 2
    assert decontaminate.contaminated(docs.limit(0), benchmark).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark, odd_docs):
    texts = ["hot"] * 70 + [f"pair {i // 2}" for i in range(60)] + [f"single {i}" for i in range(73)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shards.balanced_shards(docs, 10).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r.slot)
    assert sorted(len(s) for s in by_shard.values()) == [20] * 7 + [21] * 3
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(homes["hot"]) <= 6  # of the ten it began in
    assert sum(len(h) > 1 for text, h in homes.items() if text != "hot") <= 5  # of 30 pairs, with few single documents to make room
    assert {r.slot for r in shards.balanced_shards(odd_docs, 40).collect()} == {0}
    assert shards.balanced_shards(odd_docs.limit(0), 4).count() == 0


def test_groups_take_no_more_shards_than_they_need(spark):
    texts = ["hot"] * 400 + [f"many {i // 20}" for i in range(200)] + [f"pair {i // 2}" for i in range(200)] + [f"single {i}" for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    homes, loads = {}, [0] * 40
    for r in shards.balanced_shards(docs, 40).collect():
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
        loads[r.shard] += 1
    assert loads == [30] * 40
    assert len(homes.pop("hot")) == 14
    assert {len(h) for h in homes.values()} == {1}


def test_packing_splits_only_what_fits_nowhere():
    assert shards.pack({2: 3, 5: 1}, [4, 3, 4]) == [(5, 0, 1, 0, 4), (5, 0, 1, 1, 1), (2, 0, 1, 1, 2), (2, 1, 3, 2, 2)]


def test_quotas_never_overfill():
    allowed = shards.quotas({(0, 1): 5, (1, 0): 3, (2, 1): 4}, [0, 3, 0])
    assert allowed == {(0, 1): 5, (1, 0): 3, (2, 1): 1}


def test_personal_data_matches_plain_patterns(spark, odd_docs):
    # Invented addresses and numbers.
    texts = [
        "write a@b.c_d@e.f or x@y..z, q@w.e. zz@ now",
        "1.2.3.4.5.6.7.8 256.1.1.1 1.2.3 0010.1.1.1",
        "é 4111111111111111 4111-1111 1111 1111  4 4111111111111112",
        "+1 (234) 555-1234)) +12 +1 234 5678 9012 3456 7",
        "1" * 40_000 + " " + "a" * 40_000 + " a@b" + ".c" * 20_000,
        "IBAN DE89370400440532013000, ssn 123-45-6789, order 123-45-6788",
    ]
    found = {r.doc_id: r for r in personal.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, value):
        number = [int(d) for d in re.sub("[^0-9]", "", value)]
        luhn = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0
        return {
            "email": lambda: True,
            "ip": lambda: all(int(part) <= 255 for part in value.split(".")),
            "card": lambda: 16 <= len(number) <= 19 and luhn,
            "phone": lambda: 8 <= len(number) <= 15,
        }[kind]()

    for i, text in enumerate(texts):
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in plain.items() for m in re.finditer(p, text) if right(k, m.group())]
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert found[5].spans == "iban:5:27,ssn:33:44"
    assert all(r.spans == "" for r in personal.personal_data(odd_docs).collect())


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers in invented sentences.
    texts = [
        "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX",
        "DE89370400440532013000 2024",
        "NO93 8601 1117 947 GB29 NWBK 6016 1331 9268 19 MT84MALT011000012345MTLCAST001S",
        "DE89370400440532013001 DE8937040044053201300",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal.personal_data(docs, tuple(k for k in personal.KINDS if k.name == "iban")).collect()}
    assert found == {0: "iban:0:27", 1: "iban:0:22", 2: "iban:0:18,iban:19:46,iban:47:78", 3: ""}


def test_members_of_a_list_share_the_words_around_it(spark):
    # Invented numbers.
    texts = ["SSN: 123-45-6789, 987-65-4321, 111-22-3333", "123-45-6789; 987-65-4321 social", "123-45-6789" + " " * 40 + "ssn 987-65-4321", "ssn 123-45-6789 and 987-65-4321, order 111-22-3333"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal.personal_data(docs).collect()}
    assert found == {0: "ssn:5:16,ssn:18:29,ssn:31:42", 1: "ssn:0:11,ssn:13:24", 2: "ssn:55:66", 3: "ssn:4:15,ssn:20:31"}


def test_language_mixtures(spark, odd_docs):
    # Invented sentences.
    english, german = "the ship and the harbour were quiet that night ", "das schiff und der hafen waren nachts sehr ruhig "
    labelled = spark.createDataFrame([(english * 30, "en"), (german * 30, "de"), (None, "en"), ("x", None)], "text string, lang string")
    docs = spark.createDataFrame([(1, english), (2, german), (3, english * 12 + german * 6), (4, "123 !"), (5, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in language.identify_languages(docs, labelled).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["en", "de", "en", "und", "und"]
    assert found[3].languages == ["en", "de"] and 0.55 < found[3].score < 0.8
    assert found[1].languages == ["en"] and found[5].score == 0
    assert sorted(r.doc_id for r in language.keep_identified(docs, labelled).collect()) == [1, 2, 3]
    assert language.keep_identified(odd_docs, labelled).columns == odd_docs.columns
    assert {r.lang_pred for r in language.identify_languages(odd_docs, labelled.limit(0)).collect()} == {"und"}


def test_names_are_split_into_their_words():
    arcs = [(0, 5, -3.0), (5, 3, -3.0), (0, 2, -2.0), (9, 4, -4.0)]
    assert urls.best_split("greenfarmxnews", arcs, -9.0)[:2] == ["green", "far"]
    assert urls.best_split("abc", [], -9.0) == ["abc"]


def test_rules_decide_and_words_judge_the_rest(spark):
    rows = [(i, f"https://farm.example.org/x{i}", "<p>green farm news casino") for i in range(20)]
    rows += [(20 + i, f"http://casino.example.com/de/{i}", "<p>casino farm</p>") for i in range(20)]
    rows += [(50, "http://greencasino.net/a", ""), (51, "http://greenfarm.net/a", None), (52, None, None), (53, "no host", ""), (54, "HTTP://A.Example.ORG/es/1?q", "")]
    found = {r.page_id: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert (found[50].verdict, found[51].verdict) == ("block", "allow")
    assert (found[52].host, found[53].path, found[52].rule) == ("", "", None)
    assert (found[54].host, found[54].path, found[54].rule, found[54].verdict) == ("a.example.org", "/es/1", "example.org/es/", "block")
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert urls.judge_urls(none).where(F.col("verdict").isNotNull()).count() == 0
