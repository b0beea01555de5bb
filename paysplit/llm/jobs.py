"""The corpus operators applied to whole tables, one job each: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysplit.llm import (
    alignment,
    chunks,
    decontamination,
    language,
    lattice,
    mixing,
    ngram_join,
    perplexity,
    perspectives,
    quality_rules,
    ranked_search,
    token_archive,
    toxicity,
)
from paysplit.session import checkpoint_dir, work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """A fixed split of the documents: the checksum of the id's digits modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them, ``held_out``, teach nothing."""
    docs = _table(spark, folder, "documents")
    profiles = language.fit_profiles(docs.where(_remainder(3) != 1))
    return language.identify_language(docs, profiles).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def rule_based_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Document counts, base rule and learned verdict of every document."""
    docs = _table(spark, folder, "documents")
    trees = quality_rules.fit_quality_trees(docs, _table(spark, folder, "labels"))
    return quality_rules.apply_quality_rules(docs, trees)


def fitted_perplexity(spark: SparkSession, docs: DataFrame, folder: str) -> perplexity.PerplexityModel:
    """The classifier learned from documents labelled good and not toxic."""
    labels = _table(spark, folder, "labels")
    return perplexity.fit_perplexity(docs, labels.where("quality = 1 AND coalesce(toxic, 0) = 0"))


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is in its language's range."""
    docs = _table(spark, folder, "documents")
    return perplexity.classify_quality(docs, fitted_perplexity(spark, docs, folder))


#: Weights of the sources, in turn.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]


def document_sizes(docs: DataFrame) -> DataFrame:
    """Id, source and number of words of every document, counted once and kept with the checkpoints."""
    return docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources takes from every document."""
    checkpoint_dir(spark)
    return mixing.mix_sources(document_sizes(_table(spark, folder, "documents")), SOURCE_WEIGHTS)


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to archives and return what the files hold of each."""
    archives = work_dir(spark, "token-archives")
    token_archive.write_archives(_table(spark, folder, "documents"), archives, tokenizer_file())
    return token_archive.read_archives(spark, archives)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of partners of every document, by similarity of its word n-grams."""
    checkpoint_dir(spark)
    return ngram_join.join_similar(_table(spark, folder, "documents"))


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a seventh of them, ``held_out``, teach nothing."""
    checkpoint_dir(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = lattice.score_texts(_table(spark, folder, "documents"), _remainder(7) != 2, vocabulary)
    return scores.select("doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat part of a benchmark item, with the item."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share with documents of lower ids."""
    return chunks.repeated_passages(_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its speakers would have it as the assistant."""
    return perspectives.rotate_perspectives(_table(spark, folder, "conversations"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


#: Documents with at least this score count as toxic.
TOXIC_SCORE = 0.3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of them, ``held_out``, teach nothing."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs.where(_remainder(4) != 2), _table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def vocabulary_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of two public vocabularies correspond in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_documents(_table(spark, folder, "documents"), tokenizer_file(), pieces)
