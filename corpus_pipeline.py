"""Prepare a text corpus for training: five stages from raw documents to checked token ids.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the columns of `docs`.
`run` applies them to the folder's `documents`, writing each result as Parquet and reading it for the next stage, so
that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paywatch.llm import byte_bpe, decontamination, language_id, line_templates, near_duplicates
from paywatch.llm.written import written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return language_id.keep_identified(docs, language_id.fit_language_model(docs))


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur across documents."""
    return line_templates.drop_recurring_lines(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; the decoded text shows that nothing was lost."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_rank_file())


STAGES = [
    ("language", known_language),
    ("lines", without_recurring_lines),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the folder's documents. Results of stages go to the session's checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
