"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and encode.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step before it kept and the folder
with the other tables; all but the last return documents with the same columns.  :func:`run` writes every step's
result under the checkpoint folder and goes on from the files, so a lost executor costs at most the running step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysplit.llm import decontamination, jobs, mixing, ngram_join, perplexity, token_archive
from paysplit.session import checkpoint_dir, work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    return perplexity.keep_quality(docs, jobs.fitted_perplexity(spark, docs, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the least id."""
    checkpoint_dir(spark)
    return ngram_join.keep_first(docs, ngram_join.join_similar(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_leaks(docs, decontamination.find_leaks(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in the proportion of their weights; documents of small sources may come twice."""
    checkpoint_dir(spark)
    return mixing.mixed_documents(docs, mixing.mix_sources(jobs.document_sizes(docs), jobs.SOURCE_WEIGHTS))


def write_token_archives(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in seekable archives, and what these hold of each document."""
    archives = work_dir(spark, "token-archives")
    token_archive.write_archives(docs, archives, jobs.tokenizer_file())
    return token_archive.read_archives(spark, archives)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token archives", write_token_archives),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        kept = work_dir(spark, "corpus-pipeline")
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs
