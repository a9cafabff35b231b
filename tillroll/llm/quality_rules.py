"""Quality rules whose thresholds follow from the documents themselves.

Simple measures of a text, such as its share of repeated words, are summarised per language and
source in quantile sketches. A document is dropped when a measure lies far outside what is usual
where it comes from, so no threshold has to be set by hand for a new language or source.

A sketch is a table that counts documents in intervals which grow by a fixed factor. It gives
quantiles to within half that factor, stays small whatever it summarises, and is merged with
sketches of other tables by adding the counts.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts
from tillroll.session import save_scratch

# Documents with fewer words, or with a larger percentage of repeated ones, always fail.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Factor between the intervals of a sketch, and the value below which all count as 0.
GROWTH = 1.01
SMALLEST = 1e-6
# A value is unusual when it lies further outside the middle half of the documents than this many
# times the width of that half, which counts as LEAST_WIDTH at least.
FENCE = 5.0
LEAST_WIDTH = 0.05
# Sources with fewer documents in a language are judged by all documents of the language.
MIN_DOCUMENTS = 200

# What is compared with other documents; each is a ratio of two counts of ``measure_texts``.
RATIOS = {
    "word_length": "word_chars / n_words",
    "symbols": "n_symbols / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}

_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))  # of a character that UTF-8 writes in several
_SPACES = b" \t\n\r\x0b\x0c"


def repeated_words(text_words: list[bytes]) -> int:
    """Words that stand in a run of three words which the text has twice or more."""
    size = len(text_words)
    if size < 4:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in text_words), np.int64, size)
    pairs = np.unique(codes[:-1] * len(numbers) + codes[1:], return_inverse=True)[1]
    runs = pairs[:-1] * len(numbers) + codes[2:]
    _, run, times = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[run] > 1)
    repeated = np.zeros(size, bool)
    for offset in range(3):
        repeated[starts + offset] = True
    return int(repeated.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts that the rules are made of, for one whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES + _FOLLOWING_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure_texts(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """Counts per whole text, with columns ``id``, ``lang`` and ``source`` and ``base_failed``."""
    counts = T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS])
    # Names of the table's own columns must not meet those of the counts.
    own = documents.select(
        F.col(id_column).alias("id"),
        F.col(lang_column).alias("lang"),
        F.col(source_column).alias("source"),
        F.col(text_column).alias("text"),
    )
    found = map_texts(own, ["id", "lang", "source"], "text", counts, lambda: lambda texts: map(text_counts, texts))
    too_short = F.col("n_words") < MIN_WORDS
    return found.withColumn(
        "base_failed", too_short | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    )


def sketch_ratios(measured: DataFrame) -> DataFrame:
    """Sketches of the ``RATIOS`` of documents that keep the fixed rules.

    Columns ``lang``, ``source``, ``ratio``, ``interval`` (null for 0) and ``documents``. Rows of
    several tables may be united: equal intervals add up.
    """
    pairs = ", ".join(f"'{name}', {value}" for name, value in RATIOS.items())
    values = measured.where("NOT base_failed").selectExpr(
        "lang", "source", f"stack({len(RATIOS)}, {pairs}) AS (ratio, value)"
    )
    interval = F.when(F.col("value") > SMALLEST, F.floor(F.ln("value") / math.log(GROWTH)).cast("int"))
    return values.groupBy("lang", "source", "ratio", interval.alias("interval")).agg(
        F.count(F.lit(1)).alias("documents")
    )


def usual_ranges(sketches: DataFrame) -> DataFrame:
    """For each language and source, the range ``low`` to ``high`` of every ratio.

    One row per language and source, with a struct per ratio.
    """
    by_source = sketches.groupBy("lang", "source", "ratio", "interval").agg(F.sum("documents").alias("documents"))
    by_source = by_source.withColumn("whole_language", F.lit(False))
    by_lang = by_source.groupBy("lang", "ratio", "interval").agg(F.sum("documents").alias("documents"))
    by_lang = by_lang.withColumns({"source": F.lit(None).cast("string"), "whole_language": F.lit(True)})
    group = ["whole_language", "lang", "source", "ratio"]
    # A group has no more rows than a sketch has intervals.
    so_far = F.sum("documents").over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("interval")))
    total = F.sum("documents").over(Window.partitionBy(*group))
    value = F.coalesce(F.pow(F.lit(GROWTH), F.col("interval") + 0.5), F.lit(0.0))
    quartiles = (
        by_source.unionByName(by_lang)
        .withColumns({"so_far": so_far, "total": total, "value": value})
        .groupBy(*group)
        .agg(
            F.max("total").alias("total"),
            F.min(F.when(F.col("so_far") * 4 >= F.col("total"), F.col("value"))).alias("lower"),
            F.min(F.when(F.col("so_far") * 4 >= F.col("total") * 3, F.col("value"))).alias("upper"),
        )
    )
    margin = FENCE * F.greatest(F.col("upper") - F.col("lower"), F.lit(LEAST_WIDTH))
    ranges = quartiles.withColumn(
        "range", F.struct((F.col("lower") - margin).alias("low"), (F.col("upper") + margin).alias("high"))
    )

    def per_group(rows: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
        picked = [F.max(F.when(F.col("ratio") == name, F.col("range"))).alias(prefix + name) for name in RATIOS]
        return rows.groupBy(*keys).agg(F.max("total").alias(prefix + "documents"), *picked)

    own = per_group(ranges.where("NOT whole_language"), "lang", "source")
    shared = per_group(ranges.where("whole_language"), "lang", prefix="shared_")
    shared = shared.withColumnRenamed("lang", "shared_lang")
    enough = F.col("documents") >= MIN_DOCUMENTS
    return own.join(shared, F.col("lang").eqNullSafe(F.col("shared_lang"))).select(
        "lang", "source", *[F.when(enough, F.col(r)).otherwise(F.col(f"shared_{r}")).alias(r) for r in RATIOS]
    )


def judge_texts(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and ``reasons``.

    ``reasons`` names the ratios that are unusual for the document's language and source. Null
    and empty texts have no words, so they fail. Repeated rows and ids are judged one by one.
    Rows without language or source form groups of their own. Copies count each time, so remove
    them first where one text could make up a quarter of a source.
    """
    measured = save_scratch(measure_texts(documents, id_column, text_column, lang_column, source_column))
    # A written table: Spark sees its true size and can split a join with a very large source.
    ranges = save_scratch(usual_ranges(sketch_ratios(measured)))
    ranges = ranges.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    unusual = [
        F.when(~F.expr(value).between(F.col(f"{name}.low"), F.col(f"{name}.high")), F.lit(name))
        for name, value in RATIOS.items()
    ]
    reasons = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*unusual)))
    judged = measured.join(ranges, same, "left").withColumn("reasons", reasons)
    return judged.select(
        F.col("id").alias(id_column),
        *_COUNTS,
        "base_failed",
        (~F.col("base_failed") & (F.size("reasons") == 0)).alias("kept"),
        "reasons",
    )
