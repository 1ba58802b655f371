"""A training corpus from raw documents: clean, identify, deduplicate and pack them.

Each stage takes (spark, docs, source_dir) and returns a DataFrame. ``run`` stores the
result of a stage as Parquet in the shared folder and reads it again for the next, so a
lost executor never sends the job back beyond the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.language import keep_known_languages
from quarry.llm.line_quality import keep_good_text
from quarry.llm.near_duplicates import keep_one_of_each
from quarry.llm.packing import pack_documents
from quarry.llm.repeated_passages import without_repeats
from quarry.session import persist, run_folder
from quarry.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop failing lines and the documents that fail as a whole."""
    return keep_good_text(docs)


def language_id(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that repeat across the remaining documents."""
    return without_repeats(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = persist(stage(spark, docs, source_dir), f"{folder}/{name}")
    return docs
