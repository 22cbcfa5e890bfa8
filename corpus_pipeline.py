"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve their input columns. Nulls,
duplicate rows and extra columns are allowed, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from salescube.llm.corpus import read_table
from salescube.llm.decontamination import drop_contaminated
from salescube.llm.line_dedup import drop_duplicate_lines
from salescube.llm.near_dedup import drop_near_duplicates
from salescube.llm.quality_classifier import drop_low_quality
from salescube.llm.queries import build_packing_plan, fit_quality_model_on_train_split
from salescube.runtime.scratch import output_folder, temporary_scope, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality classifier, including all documents with no words."""
    return drop_low_quality(
        docs,
        fit_quality_model_on_train_split(docs, read_table(spark, sf_dir, "labels")),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank, and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 1024-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each output is written to ``target/<stage>``, by default in the shared directory, and read by the next
    stage. A stage's intermediate tables are deleted as soon as it finishes.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_folder(spark, target, "corpus")
    for name, stage in STAGES:
        with temporary_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
