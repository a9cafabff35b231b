"""Jobs of ``(spark, source_dir)`` that run the text operators over whole source tables.

Source folders hold ``documents``, ``benchmark``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    collocations,
    decontamination,
    exact_dedup,
    license_scan,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    quality,
    quality_rules,
    token_counts,
    toxicity,
)

# Tokenizer whose counts the training runs are planned by, in the folder that the environment
# variable TOKENIZER_DIR names, and the tokens that fit into one training sequence.
TOKENIZER = "word_bpe_49k.json"
MAX_TOKENS = 2048
# Documents scoring at least this much count as good, or as toxic.
THRESHOLD = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(source_dir, f"{name}.parquet"))


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m.label))), ",")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence names and notices in every document, for a review of what may be trained on."""
    found = license_scan.scan_licenses(table(spark, source_dir, "documents"))
    family = F.filter("matches", lambda m: m.family)
    starts = F.transform(family, lambda m: m.first_word)
    return found.select(
        "doc_id",
        "n_words",
        F.size(family).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(family).alias("base_labels"),
        _labels(F.col("matches")).alias("labels"),
        "score",
    )


def document_tokens(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokens of every document, and whether they overflow one training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = token_counts.count_tokens(table(spark, source_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item."""
    documents, benchmark = (table(spark, source_dir, t) for t in ("documents", "benchmark"))
    found = decontamination.find_benchmark_passages(documents, benchmark)
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p.n_words)
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = main_text.extract_main_text(table(spark, source_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the lines that many documents share."""
    left = line_dedup.drop_shared_lines(table(spark, source_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, compared by runs of four words."""
    documents = table(spark, source_dir, "documents")
    return near_dedup.find_near_duplicates(documents, shingle_words=4)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix with weighted sources takes from every document."""
    taken = mixing.mix_sources(table(spark, source_dir, "documents"))
    return taken.withColumn("taken", F.col("copies") * F.col("size"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is set aside to measure a model that never saw its label."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, by a model that a fifth of the labels never trains."""
    documents, labels = (table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = _held_out(5, 0)
    weights = quality.train_quality_model(documents, labels.filter(~held_out))
    return quality.score_quality(documents, weights).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each group that stays."""
    found = exact_dedup.find_copies(table(spark, source_dir, "documents"))
    return found.select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by examples that leave out a quarter of the labels."""
    documents, labels = (table(spark, source_dir, t) for t in ("documents", "labels"))
    held_out = _held_out(4, 2)
    index = toxicity.index_examples(documents, labels.filter(~held_out))
    return toxicity.score_toxicity(documents, index).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phrases of every language whose words belong together most."""
    found = collocations.find_collocations(table(spark, source_dir, "documents"))
    return found.withColumnRenamed("total", "n").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def usual_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every document is like others of its language and source."""
    return quality_rules.judge_texts(table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reasons",
    )
