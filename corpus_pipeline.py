"""Turns a folder of raw documents into a training mix.

Toxic documents go first, then copies and near-copies, then what contains passages of the
benchmarks that models are measured on. What is left is mixed to the weights of its sources.
Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, exact_dedup, mixing, near_dedup, toxicity
from tillroll.llm.jobs import table
from tillroll.session import save_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't resemble examples labelled as toxic."""
    return toxicity.drop_toxic(docs, toxicity.index_examples(docs, table(spark, sf_dir, "labels")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for."""
    return mixing.take_mix(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("benchmark passages", remove_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the documents in ``sf_dir``, each stage written before the next."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_scratch(stage(spark, docs, sf_dir))
    return docs
