"""From raw documents to model input: filter, deduplicate, decontaminate, sanitise, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and returns a DataFrame that is
written as Parquet and read again as the next step's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from racelake.llm import decontamination, rule_cascade, sanitising, segmentation, simhash
from racelake.llm.frames import read_documents
from racelake.session import fresh_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return rule_cascade.reject_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return sanitising.remove_personal_data(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts as the model's own piece ids and ranks their most probable segmentations."""
    return segmentation.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("personal_data", personal_data),
    ("piece_ids", piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each stage's table stays below the shared checkpoint folder."""
    docs, target = read_documents(spark, folder), fresh_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{target}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
