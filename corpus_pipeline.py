"""From raw documents to packed training sequences, in five stages.

Each stage works on all documents that the one before kept; each result is written as Parquet and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontaminate import without_benchmark
from strata.llm.exact_dedup import drop_duplicate_texts
from strata.llm.language_id import learn_languages, predict_languages
from strata.llm.near_dedup import drop_near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.staging import Staging
from strata.sources.tables import TableFolder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a language; those without text or letters go."""
    return predict_languages(docs, learn_languages(docs)).filter("lang_pred != 'und'").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicate_texts(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, TableFolder(sf_dir).read(spark, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token sequences to train on, by pieces of documents."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near copies", distinct_content),
    ("benchmark", unseen_by_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a data folder."""
    staging = Staging(spark, "corpus")
    docs = TableFolder(sf_dir).read(spark, "documents")
    for name, stage in STAGES:
        docs = staging.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
