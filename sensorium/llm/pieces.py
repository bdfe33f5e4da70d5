"""SentencePiece encoding and decoding with a merge-type prefix table.

Byte-pair encoding of a text ends in one certain token for each of its prefixes,
and a sequence of tokens is the encoding of its text exactly if each pair of
neighbours is. So the last token of every prefix is found from left to right: of
the pieces that an automaton finds ending there, it is the one that is compatible
with the last token of the prefix before it. The ids are then read backwards.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.shared import in_slices, map_texts

SPACE = "▁"
# Encoded parts of texts, and pairs of tokens, that a process remembers before it starts afresh (about 70 MB).
REMEMBERED = 200_000


def _mark_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("mark-each-byte", _mark_each_byte)


class PieceEncoder:
    """Encodes and decodes with a SentencePiece BPE model that has byte pieces and no normalisation."""

    def __init__(self, model: bytes):
        read = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.begin, self.end = read.bos_id(), read.eos_id()
        size = read.get_piece_size()
        self.surface = [b""] * size
        self.bytes = [0] * 256
        self.ids: dict[str, int] = {}
        for i in range(size):
            piece = read.id_to_piece(i)
            if read.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.surface[i] = bytes([int(piece[3:5], 16)])
            elif read.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()
            elif not (read.is_control(i) or read.is_unused(i)):
                self.ids[piece] = i
                self.surface[i] = piece.replace(SPACE, " ").encode()
        self.score = {piece: read.get_score(i) for piece, i in self.ids.items()}
        self.text = {i: piece for piece, i in self.ids.items()}
        self.fits: dict[int, bool] = {}
        self.pieces = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self.merge(piece) == [piece]:
                self.pieces.add_word(piece, (len(piece), i))
        self.pieces.make_automaton()
        # Texts are cut before spaces, around line ends and between letters and other
        # characters, since no piece reaches over such a place.
        letter, other = "[^\\W\\d_¹²³]", f"(?:(?![^\\W\\d_¹²³])[^{SPACE}\n])"
        self.parts = re.compile(f"{SPACE}+(?:{letter}+|{other}*)|{letter}+|{other}+|\n")
        if any(self.parts.findall(piece) != [piece] for piece in self.ids):
            raise ValueError("the model has pieces that span words")
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Plain pair merging, best score first, then leftmost: the meaning of the encoding."""
        symbols = list(text)
        while True:
            best, at = None, -1
            for i in range(len(symbols) - 1):
                score = self.score.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens' joined text is encoded as these two tokens."""
        pair = left << 32 | right
        found = self.fits.get(pair)
        if found is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            a, b = self.text[left], self.text[right]
            found = self.fits[pair] = self.merge(a + b) == [a, b]
        return found

    def encode_part(self, part: str) -> list[int]:
        """Ids of a part of a text whose spaces are marked."""
        size, fits = len(part), self.fits
        token, length = [-1] * size, [1] * size  # the last token of each prefix
        for end, (n, piece) in self.pieces.iter(part):
            if token[end] < 0:  # a prefix has one last token, so the first that fits is it
                left = token[end - n] if n <= end else -1
                if left < 0 or (fits.get(left << 32 | piece) or self.compatible(left, piece)):
                    token[end], length[end] = piece, n
        ids: list[int] = []
        end = size - 1
        while end >= 0:
            if token[end] >= 0:
                ids.append(token[end])
            else:
                ids.extend(self.bytes[b] for b in reversed(part[end].encode()))
            end -= length[end]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without begin and end."""
        if not text:
            return np.zeros(0, "<u4")
        known, found = self.known, []
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = known.get(part)
            if ids is None:
                ids = array("I", self.encode_part(part)).tobytes()
                if len(part) < 64:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[part] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; control ids are silent, and the space put before a text is taken off."""
        surface = self.surface
        text = b"".join([surface[i] for i in ids.tolist()]).decode("utf-8", "mark-each-byte")
        return text.removeprefix(" ")


_encoders: dict[bytes, PieceEncoder] = {}


def encoder(model: bytes) -> PieceEncoder:
    """The process's encoder for a model, built once."""
    key = hashlib.sha256(model).digest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (begin and end included) and the text decoded from them.

    ``docs`` needs doc_id and text (NULL counts as empty); other columns are ignored.
    An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in in_slices(batches):
            ids, texts = [], []
            for text in batch.column(1).to_pylist():
                ids.append(np.concatenate([[own.begin], own.encode(text or ""), [own.end]]).astype(np.int32))
                texts.append(own.decode(ids[-1]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(texts)], ["doc_id", "ids", "text"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, ids array<int>, text string")


def encoding_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of little-endian 32-bit ids) and decoded_sha256 of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in in_slices(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                ids = np.concatenate([[own.begin], own.encode(text or ""), [own.end]]).astype("<u4")
                rows.append((len(ids), digest(ids.tobytes()), digest(own.decode(ids).encode())))
            n, encoded, decoded = map(list, zip(*rows, strict=True)) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), run, schema)
