"""Token ids in compressed files that can be read from any place.

Documents are tokenised in ascending doc_id order and cut into blocks. Each block
is compressed as a grammar (Re-Pair): frequent pairs of neighbouring ids become
new symbols, until no pair is frequent or no symbol is free. A block stores its
symbols, the pairs behind the new ones and how many ids each stands for, so any
range of ids can be decoded without the rest. The files are a Parquet dataset
with one row for each block.
"""

from __future__ import annotations

import functools
import json
import os
import re
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorium.llm.shared import map_texts
from sensorium.session import fresh_run_dir

END = 2  # the id that closes each document
BLOCK_IDS = 2_000_000
# A pair must occur this often in a block to become a symbol, or its entry costs more than it saves.
MIN_COUNT = 8
REMEMBERED = 2_000_000


SPACE, WORD, OTHER, CONTROL = range(4)


@functools.cache
def character_kinds() -> np.ndarray:
    """The kind of every character: white space, letter or digit, other, or one that a tokenizer treats on its own terms."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    for pattern, kind in ((r"\s+", SPACE), (r"[^\W_]+", WORD), ("[\x00-\x08\x0e-\x1f\x7f-\x9f\u0130]+", CONTROL)):
        for found in re.finditer(pattern, characters):
            kinds[found.start() : found.end()] = kind
    return kinds


class WordTokenizer:
    """Encodes texts with a ``tokenizers`` file, each distinct part of a text once.

    Parts are cut where the tokenizer's own pattern always cuts: between letters
    or digits and other characters, but not after an apostrophe. White space is
    a part without ids. Texts with special tokens, control characters or a letter
    whose small form is two characters are left to the library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = tokenizers.Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.library.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a word
        self.closes[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> None:
        """Encode parts met for the first time; plain words go to the library as one text, cut where a word ends."""
        words = [p for p in parts if p.isalpha() and "\u0130" not in p]
        ids = np.frombuffer(self._encode([" ".join(words)])[0], "<u4")
        ends = (np.flatnonzero(self.closes[ids]) + 1) * 4
        if len(ends) == len(words):
            data, at = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist(), strict=True):
                self.known[word] = data[at:end]
                at = end
        rest = [p for p in parts if p not in self.known]
        self.known.update(zip(rest, self._encode(rest), strict=True))

    def encode_batch(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each whole text; none for NULL."""
        texts = [text or "" for text in texts]
        joined = "\n".join([*texts, ""]).encode().lower()
        points = np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        kinds = character_kinds().take(points)
        ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)

        # Runs of one kind; one of other characters with an apostrophe takes the letters after it.
        begins = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1]][: len(kinds)])
        kind = kinds[begins]
        quoted = np.zeros(len(begins) + 1, bool)
        quoted[np.searchsorted(begins, np.flatnonzero(points == ord("'")), "right")] = True
        begins = begins[~(quoted[:-1] & (kind == WORD))]
        offsets = begins
        if len(joined) > len(points):
            width = 1 + (points >= 0x80).astype(np.uint8) + (points >= 0x800) + (points >= 0x10000)
            offsets = np.cumsum(width, dtype=np.int64)[begins] - width[begins]
        offsets = np.append(offsets, len(joined)).astype(np.int32 if len(joined) < 1 << 31 else np.int64)
        kind_of_text = pa.string() if offsets.dtype == np.int32 else pa.large_string()
        parts = pa.Array.from_buffers(kind_of_text, len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(joined)]).dictionary_encode()

        distinct = parts.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        found = list(map(self.known.get, distinct))
        if None in found:
            self._learn([p for p, ids in zip(distinct, found, strict=True) if ids is None])
            found = list(map(self.known.get, distinct))
        own = np.frombuffer(b"".join(found), "<u4")
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        codes = parts.indices.to_numpy()
        n = sizes[codes]
        stops = np.cumsum(n)
        ids = own[np.repeat((np.cumsum(sizes) - sizes)[codes] - stops + n, n) + np.arange(n.sum())]
        # The line break after each text is white space, so no part with ids reaches over it.
        cuts = np.append(0, stops)[np.searchsorted(begins, ends)].tolist()
        encoded = [ids[start:stop] for start, stop in zip([0, *cuts], cuts)]

        controls = np.searchsorted(ends, np.flatnonzero(kinds == CONTROL), "right")
        for i in {*controls.tolist(), *(i for i, text in enumerate(texts) if "<|" in text or not unicodedata.is_normalized("NFC", text))}:
            encoded[i] = np.frombuffer(self._encode([texts[i]])[0], "<u4")
        return encoded


@dataclass
class Grammar:
    """Symbols below ``first`` are ids; symbol ``first + k`` stands for the pair ``pairs[k]``."""

    first: int
    symbols: np.ndarray
    pairs: np.ndarray
    lengths: np.ndarray  # how many ids each pair stands for

    def expanded(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pairs one after another, and where each pair's begin."""
        starts = np.concatenate([[0], np.cumsum(self.lengths)]).astype(np.int64)
        flat = np.zeros(starts[-1], np.uint32)
        for k, (left, right) in enumerate(self.pairs.tolist()):
            at = starts[k]
            for part in (left, right):
                if part < self.first:
                    flat[at] = part
                    at += 1
                else:
                    own = starts[part - self.first]
                    n = starts[part - self.first + 1] - own
                    flat[at : at + n] = flat[own : own + n]
                    at += n
        return flat, starts

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block; only the symbols that hold them are expanded."""
        new = self.symbols >= self.first
        n = np.ones(len(self.symbols), np.int64)
        n[new] = self.lengths[self.symbols[new] - self.first]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        symbols, new, n = self.symbols[low:high], new[low:high], n[low:high]
        flat, starts = self.expanded()
        # Ids stand in front of the expanded pairs, so that one lookup serves both.
        source = np.concatenate([symbols[~new].astype(np.uint32), flat])
        begin = np.empty(len(symbols), np.int64)
        begin[~new] = np.arange(len(symbols) - new.sum())
        begin[new] = starts[symbols[new] - self.first] + len(symbols) - new.sum()
        first = np.cumsum(n) - n
        ids = source[np.repeat(begin - first, n) + np.arange(int(n.sum()))]
        skipped = int(ends[low] - n[0])
        return ids[start - skipped : stop - skipped]


def compress(ids: np.ndarray, first: int, limit: int = 1 << 16) -> Grammar:
    """Replace frequent pairs of neighbouring ids by new symbols, until none is frequent or ``limit`` is reached.

    The most frequent pairs come first: those met at least 2**k times are replaced
    together, before k goes down. Where two of them overlap, the more frequent one
    wins, and the left one of two equal pairs. Symbols are linked with their
    neighbours and the places of each frequent pair are kept, so a replacement
    counts only the pairs next to it anew. Pairs with the end id stay, so documents
    begin and end with a symbol.
    """
    n = len(ids)
    symbols = np.append(ids, END).astype(np.uint64)  # a last end id closes the chain
    after, before = np.minimum(np.arange(1, n + 2), n), np.arange(-1, n)
    alive, size, pairs = np.ones(n, bool), np.ones(max(limit, first), np.int64), []
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}  # codes and places of pairs met at least 2**key times
    half = np.uint64(max(limit, first).bit_length())
    place = np.uint64(n.bit_length())
    packed = 2 * half + place <= 64

    def codes_at(at: np.ndarray) -> np.ndarray:
        return symbols[at] << half | symbols[after[at]]

    def groups_of(codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``codes`` and ``at`` sorted by code, with where each distinct code begins and how often it occurs."""
        if packed:  # sorting plain numbers is several times as fast as sorting their order
            both = np.sort(codes << place | at.astype(np.uint64))
            codes, at = both >> place, (both & np.uint64((1 << int(place)) - 1)).astype(np.int64)
        else:
            order = np.lexsort((at, codes))
            codes, at = codes[order], at[order]
        begins = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][: len(codes)])
        return codes, at, begins, np.diff(np.r_[begins, len(codes)])

    def wait(codes: np.ndarray, at: np.ndarray, counts: np.ndarray) -> None:
        common = counts >= MIN_COUNT
        own, counts = np.repeat(common, counts), counts[common]
        codes, at, powers = codes[own], at[own], np.log2(counts).astype(np.int64)
        for k in np.flatnonzero(np.bincount(powers)).tolist():
            own = np.repeat(powers == k, counts)
            waiting.setdefault(k, []).append((codes[own], at[own]))

    def count(left: np.ndarray, right: np.ndarray, at: np.ndarray) -> None:
        inside = (left != END) & (right != END)
        codes, at, _, counts = groups_of(left[inside] << half | right[inside], at[inside])
        wait(codes, at, counts)

    def find(at: np.ndarray) -> None:
        """Keep the frequent ones of the pairs that begin at these places."""
        count(symbols[at], symbols[after[at]], at)

    count(symbols[:-1], symbols[1:], np.arange(n))
    while waiting and (room := limit - first - len(pairs)) > 0:
        power = max(waiting)
        codes, at = map(np.concatenate, zip(*waiting.pop(power), strict=True))
        still = codes_at(at) == codes
        codes, at, begins, counts = groups_of(codes[still], at[still])
        strong = counts >= max(MIN_COUNT, 1 << power)
        strong[np.flatnonzero(strong)[np.argsort(-counts[strong], kind="stable")][room:]] = False
        rare = np.repeat(~strong, counts)
        wait(codes[rare], at[rare], counts[~strong])
        chosen, own = codes[begins[strong]], np.repeat(strong, counts)
        if not len(chosen):
            continue
        # Rules are numbered by falling count.
        ranked = np.argsort(-counts[strong], kind="stable")
        rank = np.empty(len(ranked), np.int64)
        rank[ranked] = np.arange(len(ranked))
        chosen = chosen[ranked]
        at, rule = at[own], np.repeat(rank, counts[strong])

        both = np.sort(at << int(half) | rule)
        at, rule = both >> int(half), both & ((1 << int(half)) - 1)
        overlap = after[at[:-1]] == at[1:]  # with the next one
        run_start = np.r_[True, ~overlap | (rule[:-1] != rule[1:])]
        begin = np.flatnonzero(run_start)[np.cumsum(run_start) - 1]
        left = (np.arange(len(at)) - begin) % 2 == 0  # of equal pairs that overlap every other one
        frequent = np.bincount(rule[left], minlength=len(chosen)) >= MIN_COUNT
        left[1:] &= ~(overlap & (rule[:-1] < rule[1:]))
        left[:-1] &= ~(overlap & (rule[1:] < rule[:-1]))
        worth = np.bincount(rule[left], minlength=len(chosen)) >= MIN_COUNT
        done = left & worth[rule]
        again = ~done & frequent[rule]
        codes, places, _, counts = groups_of(chosen[rule[again]], at[again])
        wait(codes, places, counts)  # pairs that lost places to others
        if not worth.any():
            continue
        oldest = first + len(pairs)
        number = oldest + np.cumsum(worth) - 1
        at, new = at[done], number[rule[done]]
        halves = np.stack([chosen >> half, chosen & np.uint64((1 << int(half)) - 1)], 1).astype(np.int64)[worth]
        size[number[worth]] = size[halves[:, 0]] + size[halves[:, 1]]
        pairs.extend(halves.tolist())

        gone = after[at]
        symbols[at], symbols[gone], alive[gone] = new, END, False
        after[at] = after[gone]
        before[after[at]] = at
        beside = before[at]
        find(np.concatenate([at, beside[symbols[beside] < oldest]]))
    rules = np.array(pairs, np.uint32).reshape(-1, 2)
    return Grammar(first, symbols[:n][alive].astype(np.uint32), rules, size[first : first + len(rules)].astype(np.uint32))


FILE_SCHEMA = "first_doc long, n_ids long, first_symbol int, doc_ids binary, doc_sizes binary, symbols binary, pairs binary, lengths binary"


def write_token_files(docs: DataFrame, tokenizer: str, path: str, block_ids: int = BLOCK_IDS) -> None:
    """Tokenise ``docs`` (doc_id unique, text; NULL counts as empty) and write the blocks to ``path``.

    Rows without a doc_id are left out. ``tokenizer`` is the JSON definition for the ``tokenizers`` library. Documents
    are sorted by ranges of doc_id; a task holds one block of about ``block_ids``
    ids, or one document if that is longer.
    """
    first = max(tokenizers.Tokenizer.from_str(tokenizer).get_vocab().values()) + 1
    limit = 1 << 16 if first < 60_000 else first + 16_384

    def block(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids = np.concatenate([x for _, x in held])
        grammar = compress(ids, first, limit)
        width = "<u2" if limit <= 1 << 16 else "<u4"
        row = {
            "first_doc": held[0][0],
            "n_ids": len(ids),
            "first_symbol": first,
            "doc_ids": np.array([d for d, _ in held], "<i8").tobytes(),
            "doc_sizes": np.array([len(x) for _, x in held], "<u4").tobytes(),
            "symbols": grammar.symbols.astype(width).tobytes(),
            "pairs": grammar.pairs.astype("<u4").tobytes(),
            "lengths": grammar.lengths.astype("<u4").tobytes(),
        }
        kinds = [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds, strict=True)], list(row))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, n = _tokenizer(tokenizer), [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), own.encode_batch(batch.column(1).to_pylist()), strict=True):
                held.append((doc_id, np.append(ids, np.uint32(END))))
                n += len(ids) + 1
                if n >= block_ids:
                    yield block(held)
                    held, n = [], 0
        if held:
            yield block(held)

    ordered = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_texts(ordered, run, FILE_SCHEMA).write.parquet(path)


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """The process's tokenizer for a definition, built once."""
    if definition not in _tokenizers:
        _tokenizers[definition] = WordTokenizer(definition)
    return _tokenizers[definition]


def read_grammar(row: dict) -> Grammar:
    """The grammar of one stored block."""
    pairs = np.frombuffer(row["pairs"], "<u4").reshape(-1, 2)
    width = "<u2" if row["first_symbol"] < 60_000 else "<u4"
    return Grammar(row["first_symbol"], np.frombuffer(row["symbols"], width), pairs, np.frombuffer(row["lengths"], "<u4"))


def token_file_index(files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, decoded from the files' rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = read_grammar(row).decode().astype("<u4")
                sizes = np.frombuffer(row["doc_sizes"], "<u4").astype(np.int64)
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(ids[end - n : end].tobytes()) for end, n in zip(ends, sizes, strict=True)]
                columns = [pa.array(np.frombuffer(row["doc_ids"], "<i8")), pa.array(ends - sizes + row["before"]), pa.array(sizes), pa.array(checks, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One narrow row for each block.
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("first_doc", "n_ids").select("first_doc", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return files.join(starts, "first_doc").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenise_to_files(docs: DataFrame, tokenizer: str, path: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and return their index, read back from them.

    ``path`` defaults to a new folder in the shared checkpoint folder. An empty table gives an empty index.
    """
    path = path or fresh_run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer, path)
    return token_file_index(docs.sparkSession.read.parquet(path))
