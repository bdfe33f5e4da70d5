"""Prepares a text corpus for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
the result of each as Parquet and reads it again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.llm import decontaminate, exact, jobs, language, pieces, simhash
from sensorium.session import materialize
from sensorium.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that have a main language."""
    return language.keep_identified(docs, jobs.language_examples(spark, data_dir))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The piece ids of each document, and the text decoded from them."""
    return pieces.encode_documents(docs, jobs.piece_model())


STAGES = [
    ("language", identified_language),
    ("exact copies", without_copies),
    ("near-duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmarks),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
