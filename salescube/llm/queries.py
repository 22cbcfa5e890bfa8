"""Jobs that run each corpus operator on a folder of ``documents``, ``labels`` and ``benchmark`` tables.

The jobs use the operators' default parameters. Where an operator returns full texts or long lists,
the job returns their hashes, which are small enough to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    flatten,
    inline_outer,
    sha2,
    size,
    sort_array,
    transform,
)

from salescube.llm.corpus import read_table
from salescube.llm.crf import ChainModel
from salescube.llm.decontamination import find_contamination
from salescube.llm.license_scan import LICENSE_NAMES, scan_licenses
from salescube.llm.line_dedup import remove_duplicate_lines
from salescube.llm.near_dedup import find_near_duplicates
from salescube.llm.packing import tokenise_into_pieces, pack_pieces
from salescube.llm.quality_classifier import (
    DEFAULT_THRESHOLD,
    score_quality,
    train_quality_model,
)
from salescube.llm.quality_rules import apply_quality_rules
from salescube.llm.secret_scan import find_secrets
from salescube.llm.substring_dedup import remove_repeated_passages
from salescube.llm.token_counts import count_section_tokens


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining text."""
    result = remove_repeated_passages(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by pattern, a hash of their spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, perplexity, and ``kept`` flag."""
    return apply_quality_rules(read_table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    result = remove_duplicate_lines(read_table(spark, folder, "documents"))
    return result.select("doc_id", "n_lines", "n_removed", "text")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per paragraph of each document; a document with no text gets one row with a null section."""
    doc_counts = count_section_tokens(read_table(spark, folder, "documents"))
    sections = doc_counts.select(
        "doc_id", col("n_tokens").alias("document_tokens"), inline_outer("sections")
    )
    sections = sections.fillna(0, ["n_tokens", "n_crossing"]).withColumnRenamed(
        "name", "section"
    )
    return sections.withColumn("section", col("section").cast("int"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs,
        fit_quality_model_on_train_split(docs, read_table(spark, folder, "labels")),
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def fit_quality_model_on_train_split(docs: DataFrame, labels: DataFrame) -> ChainModel:
    """Train the line classifier, excluding the 20% of ids held out for evaluation."""
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match positions for the four most common licences, all labels, and restriction score."""
    common_notices = F.filter(
        "notices", lambda notice: notice.phrase.isin(*LICENSE_NAMES)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(common_notices).cast("long").alias("n_base"),
        array_min(common_notices["word"]).alias("first_word"),
        array_max(common_notices["word"]).alias("last_word"),
        array_join(
            sort_array(array_distinct(flatten(common_notices["labels"]))), ","
        ).alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and whether it is kept as the representative."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece to a position in a 1024-token training sequence."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenise and pack a corpus, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        tokenise_into_pieces(docs)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark overlap: its matched word count, and the count and hash of matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_JOBS = (
    substring_dedup,
    secret_scan,
    quality_rules,
    line_dedup,
    token_counts,
    quality_classifier,
    license_scan,
    near_dedup,
    sequence_packing,
    decontamination,
)
JOBS = {job.__name__: job for job in _JOBS}
