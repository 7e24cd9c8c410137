"""One job for each corpus operator: reads its tables from a folder and returns the operator's whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    html_text,
    language_id,
    license_scan,
    line_templates,
    near_duplicates,
    repeated_passages,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id and class_id (smallest doc_id of its near-duplicates) of every document."""
    return near_duplicates.find_near_duplicates(_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return byte_bpe.digest_documents(_table(spark, folder, "documents"), byte_bpe.read_rank_file())


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that occur elsewhere too: counts, a digest and the text."""
    found = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    # A cut may halve a character; what is left of it is shown as a replacement sign.
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document, learned from the labels outside the hold-out."""
    docs = _table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_judge(docs, _table(spark, folder, "labels")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the documents outside the hold-out."""
    docs = _table(spark, folder, "documents")
    return language_id.identify_languages(docs, language_id.fit_language_model(docs))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity and place."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return license_scan.find_notices(_table(spark, folder, "documents"))
