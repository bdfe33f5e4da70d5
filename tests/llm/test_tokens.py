import math
import random
import zlib

import numpy as np
import sentencepiece
from conftest import tokenizer_file
from pyspark.sql import functions as F

from sensorium.llm import katz, pieces, tokenfiles

BITS = ["a", "B", "the", " ", "  ", "\n", "é", "漢", "😀", "aaaa", "▁", "12", "'s", "''", "*'", "ing", "<s>", "<|endoftext|>", "\t", "\x00", "ß", "́", "_", "."]


def random_texts(n):
    random.seed(4)
    return ["".join(random.choices(BITS, k=random.randrange(14))) for _ in range(n)]


def test_piece_ids_equal_the_library():
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    own, library = pieces.PieceEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in random_texts(3000):
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text)
        assert own.decode(ids) == library.decode(ids.tolist())


def test_piece_encoding_of_odd_rows(odd_docs):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        found = {r.doc_id: r for r in pieces.encode_documents(odd_docs, file.read()).collect()}
    assert found[0].ids == [1, 2]
    assert all(found[r.doc_id].text == (r.text or "") for r in odd_docs.collect())


def test_word_ids_equal_the_library():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        own = tokenfiles.WordTokenizer(file.read())
    texts = random_texts(3000)
    expected = [e.ids for e in own.library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in own.encode_batch(texts)] == expected


def test_any_range_of_a_grammar_decodes():
    random.seed(5)
    for n in (0, 1, 2, 7, 3000):
        ids = np.random.default_rng(n).integers(1, 6, n).astype(np.uint32)
        grammar = tokenfiles.compress(ids, 100, 200)
        assert (grammar.decode() == ids).all()
        for _ in range(20):
            start, stop = sorted(random.choices(range(n + 2), k=2))
            assert (grammar.decode(start, stop) == ids[start:stop]).all()


def test_no_frequent_pair_is_left():
    for seed in range(60):
        chance = np.random.default_rng(seed)
        ids = chance.integers(1, chance.integers(3, 30), chance.integers(0, 3000)).astype(np.uint32)
        grammar = tokenfiles.compress(ids, 100)
        assert (grammar.decode() == ids).all()
        last, met = {}, {}
        symbols = grammar.symbols.tolist()
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            if tokenfiles.END not in pair and last.get(pair, -2) < i - 1:  # overlapping pairs count once
                last[pair], met[pair] = i, met.get(pair, 0) + 1
        assert max(met.values(), default=0) < tokenfiles.MIN_COUNT


def test_of_overlapping_pairs_the_more_frequent_becomes_a_symbol():
    parts = [[100 + k, 10, 11, 12] for k in range(8)] + [[200 + k, 11, 12] for k in range(7)]
    ids = np.array(sum(parts, []), np.uint32)
    grammar = tokenfiles.compress(ids, 1000)
    assert grammar.pairs[0].tolist() == [11, 12]
    assert (grammar.decode() == ids).all()


def test_new_words_reach_the_library_together():
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        own = tokenfiles.WordTokenizer(file.read())
    asked, encode = [], own._encode
    own._encode = lambda texts: asked.extend(texts) or encode(texts)
    text = " ".join(a + b + c for a in "bcdfé" for b in "aeiou" for c in "klmnß")
    (ids,) = own.encode_batch([text])
    assert ids.tolist() == own.library.encode(text, add_special_tokens=False).ids
    assert len(asked) < 5


def test_token_files_round_trip(odd_docs):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    rows = sorted(tokenfiles.tokenise_to_files(odd_docs, definition).collect())
    library, start = tokenfiles.WordTokenizer(definition).library, 0
    for row, doc in zip(rows, sorted(odd_docs.select("doc_id", "text").collect()), strict=True):
        ids = [*library.encode(doc.text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert tokenfiles.tokenise_to_files(odd_docs.limit(0), definition).count() == 0


def test_probabilities_after_each_word_add_up_to_one(spark):
    texts = ["a b a c", "a b", "b a a d e", "c a b b a f", "g a", None, ""] * 3
    words = ["a", "b", "c", "d", "e", "f", "g", "unseen"]
    asked = [f"{first} {then}" for first in words for then in words] + words
    rows = [(i, t) for i, t in enumerate(texts)] + [(100 + i, t) for i, t in enumerate(asked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = katz.word_pairs(docs, F.col("doc_id") < 100)
    model, total = katz.pair_model(pairs)
    assert total == sum(len((t or "").split()) + 1 for t in texts)
    name = {spark.sql("SELECT xxhash64(:w)", {"w": w}).first()[0]: w for w in [*words, katz.END]}
    chance = {}
    for r in model.collect():
        if r.prev in name:
            chance.setdefault(name[r.prev], {})[name[r.word]] = 10**r.score
    for first in words:
        assert math.isclose(sum(chance[first].values()), 1, abs_tol=1e-9)


def test_plain_word_model_and_odd_rows(spark, odd_docs):
    found = {r.doc_id: r for r in katz.score_texts(odd_docs, F.col("doc_id") % 2 == 0).collect()}
    counts = {}
    for r in odd_docs.where("doc_id % 2 = 0").collect():
        for word in [*(r.text or "").encode().lower().split(), None]:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for r in odd_docs.collect():
        tokens = [*(r.text or "").encode().lower().split(), None]
        base = sum(math.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        row = found[r.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
