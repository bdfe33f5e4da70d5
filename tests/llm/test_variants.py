import random
from collections import Counter

from sensorium.llm import variants


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def plain_variants(counts, times):
    """The same result from all edits of every word."""
    letters = sorted({c for word in counts for c in word})
    near = {w: {e for e in edits(w, letters) if e in counts} - {w} for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best is not None and counts[best] >= times * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows[w] = (w, form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def test_variants_match_all_edits(spark):
    random.seed(3)
    words = []
    for letters in ("ab", "abcé", "abcdefghijklmnop"):  # few letters give many repeated bigrams
        for _ in range(60):
            word = "".join(random.choices(letters, k=random.randrange(5, 13)))
            words += [word] * random.choice([1, 2, 3, 40, 500])
            for _ in range(4):
                word = random.choice([*edits(word, letters)])
                words += [word] * random.choice([1, 1, 2, 5, 45])
    words += ["aaaaaaaa"] * 30 + ["aaaaaaaaa"] * 2 + ["漢漢漢漢漢漢漢"] * 20 + ["漢漢漢字漢漢漢"] * 2
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    found = variants.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int")).collect()
    assert {r.word: tuple(r) for r in found} == plain_variants(counts, 10)
    assert len(found) == len(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(11)]
    found = variants.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()
    assert {tuple(r) for r in found} == {(word, "w11") for word, _ in chain}


def test_pivots_are_the_cheapest_pair_apart():
    random.seed(9)
    for _ in range(300):
        price = {at: random.randrange(20) for at in random.sample(range(12), 3 + random.randrange(3))}
        cost = lambda a, b: price[a] + price[b] + variants.APART * (b - a)
        a, b = variants.pivots([*price.items()])
        assert b - a >= 2 and cost(a, b) == min(cost(a, b) for a in price for b in price if b - a >= 2)


def test_words_of_odd_texts(spark, odd_docs):
    texts = [(1, "Straße ÀÉÎÕÜ×÷abc x1yzabcdef don't, UPPERCASE"), (2, "x" * 50_000 + " " + "x" * 50_000 + "y"), (3, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = sorted((r.doc_id, r.word) for r in variants.document_words(docs).where("doc_id = 1").collect())
    assert found == [(1, "uppercase"), (1, "yzabcdef"), (1, "ÀÉÎÕÜ×÷abc")]
    long = {len(r.word): r for r in variants.spelling_variants(variants.document_words(docs), min_count=1).collect()}
    assert long[50_000].n_near == long[50_001].n_near == 1
    assert variants.spelling_variants(variants.document_words(odd_docs)).count() == 0
    assert variants.spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0
