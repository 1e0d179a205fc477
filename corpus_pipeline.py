"""The whole preparation of a training corpus, as five stages over the table ``documents``.

Every stage takes what its predecessor kept.  All but the last return the columns
of ``documents``; the last adds how often each document should be sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavesafe.llm import boilerplate, contamination, language, mixing, near_duplicates
from pavesafe.llm.frames import table
from pavesafe.sources.workspace import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; those without a letter go."""
    return language.accepted(docs, language.fit(language.training_rows(docs)))


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return boilerplate.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return contamination.without_leaks(docs, table(spark, folder, "benchmark"))


def sampling_rates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with the rate that brings the domains to their target weights."""
    return mixing.mix(docs, table(spark, folder, "labels"))


STAGES = [
    ("language", known_languages),
    ("line dedup", own_lines),
    ("near-duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("mixing", sampling_rates),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing what each one keeps."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus-stage")
    return docs
