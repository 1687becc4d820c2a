"""The corpus pipeline: from raw documents to token ids, stage by stage.

Each stage takes all documents that the one before kept and is written as
Parquet before the next begins, so a lost run resumes from whole tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweather.llm.decontamination import without_test_items
from tripweather.llm.near_duplicates import without_near_duplicates
from tripweather.llm.personal_data import without_personal_data
from tripweather.llm.piece_tokenizer import with_pieces
from tripweather.llm.preference_ranking import fit_quality, training_rows, without_poor_documents
from tripweather.session import work_dir
from tripweather.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return without_poor_documents(docs, fit_quality(training_rows(spark, sf_dir), known="features"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, 80 % in common."""
    return without_near_duplicates(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    return without_test_items(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders in the place of personal data."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids."""
    return with_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_test_passages),
    ("personal data", mask_personal_data),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus", uuid.uuid4().hex[:12])
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
