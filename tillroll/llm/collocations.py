"""Finds the phrases of each language whose words belong together most.

A phrase is scored by how much more often it occurs than its two parts would meet by chance, at
the cut where that is least. The best phrases are found by branch and bound. Phrases grow word
by word from those that are frequent enough, since no phrase is more frequent than a part of it.
A phrase that begins or ends with a word found ``f`` times in ``total`` words can't score above
``SCALE * total / f``, so the search begins with phrases between rare words. Their scores tell
how frequent the first and last word of a better phrase can be, and the search is extended that
far, until nothing left out could be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import save_scratch

MIN_COUNT = 100
MAX_WORDS = 5
BEST = 2000
SCALE = 1000
# The search begins with phrases whose first and last words are at most this many times as
# frequent as a phrase must be.
FIRST_REACH = 64
UNLIMITED = 2**62

# Bits of a set that tasks test membership in. It may take strangers for members, which costs
# work but changes no count, so its size is the same for any number of members.
_SET_BITS = 26
# Words that a task counts together.
_BATCH_WORDS = 4_000_000
# Parts of a language that are ranked side by side before the best of all are picked.
_RANKED_PARTS = 64

_END = b"\xff"  # never part of UTF-8
_PIECES = bytes(
    0xFF if byte in b".,;:!?\n\x0b\x0c\r" else byte + 32 if byte in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" else byte
    for byte in range(256)
)
_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)
_COUNTED = "lang string, phrase string, n long, inner boolean"


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _slots(lang: str, *words: np.ndarray) -> np.ndarray:
    """Places in a member set of phrases that are given as one array of word hashes per place."""
    mixed = np.full(len(words[0]), crc32(lang.encode()), np.uint64)
    for word, factor in zip(words, _FACTORS):
        mixed = (mixed + word) * factor
        mixed ^= mixed >> np.uint64(31)
    return (mixed * _FACTORS[-1] >> np.uint64(64 - _SET_BITS)).astype(np.int64)


def _among(members: bytes, lang: str, *words: np.ndarray) -> np.ndarray:
    """Whether each phrase is in a set that ``member_set`` made."""
    slots = _slots(lang, *words)
    return (np.frombuffer(members, np.uint8)[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def member_set(phrases: DataFrame) -> bytes:
    """The bits of ``lang`` and ``phrase`` rows, compressed; 8 MB at most, whatever their number."""

    def run(batches):
        for batch in batches:
            slots = [
                _slots(lang, *(np.array([crc32(word)], np.uint64) for word in phrase.encode().split(b" ")))[0]
                for lang, phrase in zip(*(batch.column(i).to_pylist() for i in range(2)))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64())], ["slot"])

    slots = phrases.select("lang", "phrase").mapInArrow(run, "slot long")
    place = F.col("slot") + 1  # Spark's bitmaps count from 1
    bits = slots.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    whole = bytearray(1 << (_SET_BITS - 3))
    for row in bits.collect():
        start = (row.bucket - 1) * len(row.bits)
        whole[start : start + len(row.bits)] = row.bits
    return compress(whole, 1)


def _repeated(columns: list[np.ndarray], numbers: int) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct row of ``columns``, the place of one such row and how many there are."""
    key, top = columns[0].astype(np.int64), numbers
    for column in columns[1:]:
        if top * numbers >= 1 << 63:
            distinct, key = np.unique(key, return_inverse=True)
            top = len(distinct)
        key = key * numbers + column
        top *= numbers
    _, places, counts = np.unique(key, return_index=True, return_counts=True)
    return places, counts


def _count_batch(
    lang: str, words: list[bytes], text: np.ndarray, size: int, sets: tuple[bytes, ...]
) -> pa.RecordBatch:
    """Phrases of ``size`` words in ``text``, numbers of ``words`` with 0 between pieces."""
    if size == 1:
        counts = np.bincount(text, minlength=len(words))
        counts[0] = 0
        starts = np.flatnonzero(counts)
        counts, columns, inner = counts[starts], [starts], np.ones(len(starts), bool)
    else:
        frequent, near, shorter = sets
        hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
        is_frequent, is_near = (_among(members, lang, hashes) for members in (frequent, near))
        is_frequent[0] = False
        is_near &= is_frequent
        begin, end = is_near[text[: len(text) - size + 1]], is_near[text[size - 1 :]]
        starts = np.flatnonzero(begin | end)
        for place in range(size):
            starts = starts[is_frequent[text[starts + place]]]
        # Shorter phrases are known if they begin or end near; these must be frequent themselves.
        for first in (0, 1) if size > 2 else ():
            part = [text[starts + first + place] for place in range(size - 1)]
            unknown = ~(is_near[part[0]] | is_near[part[-1]])
            starts = starts[unknown | _among(shorter, lang, *(hashes[column] for column in part))]
        columns = [text[starts + place] for place in range(size)]
        places, counts = _repeated(columns, len(words))
        columns = [column[places] for column in columns]
        inner = is_near[columns[0]] & is_near[columns[-1]]
    spelt = pa.array(words, pa.binary())
    parts = [spelt.take(pa.array(column)) for column in columns]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())) if size > 1 else parts[0]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(counts), pa.string()), phrases.cast(pa.string()), pa.array(counts, pa.int64()), pa.array(inner)],
        ["lang", "phrase", "n", "inner"],
    )


def count_phrases(texts: DataFrame, size: int, sets: tuple[bytes, bytes, bytes] | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n``, the occurrences of phrases of ``size`` words in ``texts``.

    From two words on, ``sets`` are member sets of the frequent words, of the words that phrases
    must begin or end with, and of the frequent phrases one word shorter that do so. ``inner``
    tells phrases that both begin and end with such a word. Each task adds up what it reads before the shuffle.
    """
    shared = texts.sparkSession.sparkContext.broadcast(sets)

    def count(lang: str, rows: pa.Array, members: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
        numbers = _Numbers({_END: 0})
        pieces, held = [], 0
        for row, text in enumerate(rows):
            words = (text.as_py() or b"").translate(_PIECES).replace(_END, b" \xff ").split()
            words.append(_END)
            pieces.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            held += len(words)
            if held >= _BATCH_WORDS or row == len(rows) - 1:
                text = np.concatenate(pieces)
                if len(text) >= size:
                    yield _count_batch(lang, list(numbers), text, size, members)
                numbers, pieces, held = _Numbers({_END: 0}), [], 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = tuple(map(decompress, shared.value or ()))
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for lang in batch.column(0).unique():
                yield from count(lang.as_py(), texts.filter(pc.equal(batch.column(0), lang)), members)

    found = texts.mapInArrow(run, _COUNTED)
    return found.groupBy("lang", "phrase", "inner").agg(F.sum("n").alias("n"))


def _score(counts: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` of ``size`` words with the counts ``l`` and ``r`` of their parts and the score at the worst cut."""
    parts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    parts = parts.withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}
    )
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    whole = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"({SCALE} * {whole('a')} * {whole('total')}) div ({whole('l')} * {whole('r')})")
    return (
        parts.join(lefts, ["lang", "left"])
        .join(rights, ["lang", "right"])
        .join(totals, "lang")
        .groupBy("lang", "phrase", "a", "total")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "total", "cut.score")
    )


def _explore(texts: DataFrame, words: DataFrame, totals: DataFrame, min_count: int, max_words: int) -> DataFrame:
    """Scores of all phrases that begin and end with words no more frequent than ``reach``.

    Phrases that stand in a longer one whenever they occur are left out.
    """
    known = words.join(totals, "lang")
    frequent, near = member_set(known), member_set(known.where("n <= reach"))
    levels, shorter = [], compress(b"")
    for size in range(2, max_words + 1):
        counted = count_phrases(texts, size, (frequent, near, shorter)).where(F.col("n") >= min_count)
        levels.append(save_scratch(counted.withColumn("size", F.lit(size))))
        if size < max_words:
            shorter = member_set(levels[-1])
    counts = words.select("lang", "phrase", "n")
    phrases, longer = None, None
    for level in levels:
        counts = counts.unionByName(level.select("lang", "phrase", "n"))
        phrases = phrases.unionByName(level) if phrases else level
        for part in ("substring_index(phrase, ' ', size - 1)", "substring_index(phrase, ' ', 1 - size)"):
            parts = level.selectExpr("lang", f"{part} AS phrase", "n AS a")
            longer = longer.unionByName(parts) if longer else parts
    phrases = phrases.where("inner").select("lang", "phrase", "size", F.col("n").alias("a"))
    free = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")
    return _score(counts, free, totals.select("lang", "total"))


def _pick_best(scored: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` phrases of each language with their ``rank``."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))
    for keys in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")
        scored = scored.withColumn("part", part).withColumn("rank", rank).where(F.col("rank") <= limit)
    return scored.drop("part")


def find_collocations(
    documents: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    limit: int = BEST,
) -> DataFrame:
    """The ``limit`` best phrases per language, at least ``min_count`` times in all texts.

    Phrases have 2 to ``max_words`` words between spaces, A-Z lower-cased, and don't cross
    punctuation or line ends. Columns: ``lang`` (``und`` for null), ``rank``, ``phrase``, ``a``
    (its occurrences, overlapping ones included), ``l`` and ``r`` (those of its parts), ``total`` (words of the
    language) and ``score``. Equal scores are ranked by ``a``, then by the phrase's bytes. A phrase that never
    occurs outside one longer phrase is left out. Repeated rows count each time; null and empty
    texts have no words.
    """
    texts = documents.select(
        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text")
    )
    words = save_scratch(count_phrases(texts, 1))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = save_scratch(totals.withColumn("reach", F.lit(min_count * FIRST_REACH).cast("long")))
    words = words.where(F.col("n") >= min_count)
    found, searching = None, True
    while searching:
        best = save_scratch(_pick_best(_explore(texts, words, totals, min_count, max_words), limit))
        last = best.where(F.col("rank") == limit).select("lang", "score")
        # No phrase with a more frequent word at either end scores as high as the last one.
        needed = F.when(F.col("score") > 0, F.expr(f"(CAST({SCALE} AS DECIMAL(19, 0)) * total) div score"))
        totals = save_scratch(totals.join(last, "lang", "left").withColumn("needed", F.coalesce(needed, F.lit(UNLIMITED))))
        settled = best.join(totals.where("needed <= reach"), "lang", "left_semi")
        found = found.unionByName(settled) if found else settled
        totals = totals.where("needed > reach").select("lang", "total", F.col("needed").alias("reach"))
        texts = texts.join(totals, "lang", "left_semi")
        searching = not totals.isEmpty()
    return found.select("lang", "rank", "phrase", "a", "l", "r", "total", "score")
