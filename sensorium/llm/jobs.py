"""The corpus operators applied to the tables of a data folder.

Each job is a function ``(spark, data_dir) -> DataFrame`` over the whole table.
``documents`` holds doc_id, text, lang and source; ``benchmark`` item_id and text;
``pages`` page_id, url and html. Tokenizer files are looked up in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorium.llm import decontaminate, exact, katz, language, personal, pieces, secrets, shards, simhash, tokenfiles, urls
from sensorium.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled documents that language models learn from; one fold of four is held out."""
    return read_table(spark, data_dir, "documents").where((_fold(4) != 2) & F.col("lang").isNotNull()).select("text", "lang")


def piece_model() -> bytes:
    with open(_tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark texts."""
    return decontaminate.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups they form."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, equal texts together."""
    placed = shards.balanced_shards(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    return pieces.encoding_digests(read_table(spark, data_dir, "documents"), piece_model())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from three folds of four."""
    docs = read_table(spark, data_dir, "documents")
    found = language.identify_languages(docs, language_examples(spark, data_dir))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal.personal_data(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all those with equal text."""
    found = exact.copy_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model of nine folds of ten."""
    return katz.score_texts(read_table(spark, data_dir, "documents"), _fold(10) != 0)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of all documents, and where each document lies in them."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return tokenfiles.tokenise_to_files(read_table(spark, data_dir, "documents"), definition)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    return secrets.secrets(read_table(spark, data_dir, "documents"))
