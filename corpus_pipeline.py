"""Prepare a document table for language-model training, stage by stage.

Every stage reads the documents that the one before it kept and returns rows of
the same columns.  Stages remove documents by id, so rows without an id pass
through, and rows that repeat an id stand or fall together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import materialize, read_table
from tillroll.llm.decontamination import contaminated_documents
from tillroll.llm.digest_index import exact_groups
from tillroll.llm.language import UNDETERMINED, language_of, learn_languages
from tillroll.llm.mixing import mix_sources
from tillroll.llm.ngram_join import jaccard_groups

#: Share of a text's n-grams that must speak for its language.
LANGUAGE_SCORE = 0.3


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not among the removed ones."""
    return docs.join(removed.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the texts written in one of the languages that the labelled documents teach."""
    found = language_of(spark, learn_languages(docs), F.col("text"))
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= LANGUAGE_SCORE))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id of every group of equal texts."""
    return without(docs, exact_groups(docs).where("not kept"))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group that shares most five-word runs."""
    return without(docs, jaccard_groups(docs).where("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that hold an item of the benchmark table."""
    return without(docs, contaminated_documents(docs, read_table(spark, sf_dir, "benchmark")))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share of words."""
    copies = mix_sources(docs).select("doc_id", "copies").where("doc_id is not null").dropDuplicates(["doc_id"])
    joined = docs.alias("d").join(copies.alias("c"), F.col("d.doc_id") == F.col("c.doc_id"), "left")
    repeated = F.array_repeat(F.struct("d.*"), F.coalesce("c.copies", F.lit(1)).cast("int"))
    return joined.select(F.explode(repeated).alias("row")).select("row.*")


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
