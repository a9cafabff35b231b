"""Groups misspelt words with the frequent words they were meant to be.

Words are compared by how often they hold each letter. One letter inserted, deleted or replaced
changes these counts by a squared distance of one or two, and products of whole blocks of counts
give the distances of all words in two blocks at once. Few pairs are that close; only
these are compared letter by letter.

Letters are dealt into four groups. An edit touches at most two letters, so near words agree on
at least two groups. Words are blocked by their length and their letters of two groups, which
leaves out no pair and keeps blocks small however many words there are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import drop_scratch, save_scratch

# Letters of a word: ASCII ones and those from U+00C0 to U+00FF, which UTF-8 writes as C3 and
# one more byte.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
MIN_LENGTH = 7
MIN_COUNT = 2
# A word is a variant of a near one that is at least this many times as frequent.
FORM_FACTOR = 10

_LETTER_GROUPS = 4
# Pairs of letter groups on which near words may agree.
AGREEMENTS = list(combinations(range(_LETTER_GROUPS), 2))
# Words in a part of a block; products of two parts take some 30 MB.
_PART_WORDS = 2048
# Rows that one task compares at a time, in many small blocks.
_TASK_ROWS = 20_000

_PLACE = np.full(0x100, -1)
_PLACE[LETTERS] = np.arange(len(LETTERS))
_GROUP_MASKS = [np.array(LETTERS) % _LETTER_GROUPS == group for group in range(_LETTER_GROUPS)]


def letter_counts(letters: np.ndarray, owners: np.ndarray, words: int) -> np.ndarray:
    """One row per word with the number of times it holds each letter."""
    cells = np.bincount(owners * len(LETTERS) + _PLACE[letters], minlength=words * len(LETTERS))
    return cells.reshape(words, len(LETTERS)).astype(np.float64)


def _shared_letters(text: np.ndarray, one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """Letters that pairs of different words have in common from one end on.

    ``one`` and ``other`` are the places of their first letters in ``text``, or of their last ones with a
    ``step`` of -1. A 0 stands between words.
    """
    shared = np.zeros(len(one), np.int64)
    alike = np.arange(len(one))
    while len(alike):
        at = step * shared[alike]
        alike = alike[text[one[alike] + at] == text[other[alike] + at]]
        shared[alike] += 1
    return shared


def near_pairs(words: list[str], blocks: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
    """Places of words that one edit turns into each other, and the first agreement of each pair.

    Each of ``blocks`` has two sides, which hold places in ``words``; words of one side are compared with those
    of the other.
    """
    text = np.frombuffer(f"\0{chr(0).join(words)}\0".encode("latin-1"), np.uint8)
    ends = np.flatnonzero(text == 0)
    starts, lengths = ends[:-1] + 1, np.diff(ends) - 1
    counts = letter_counts(text[text > 0], np.repeat(np.arange(len(words)), lengths), len(words))
    sizes = (counts**2).sum(axis=1)
    pairs = [np.zeros((2, 0), np.int64)]
    for left, right in blocks:
        distances = sizes[left][:, None] + sizes[right][None, :] - 2 * counts[left] @ counts[right].T
        rows, columns = np.nonzero((distances > 0) & (distances <= 2))
        one, other = left[rows], right[columns]
        ahead = _shared_letters(text, starts[one], starts[other], 1)
        behind = _shared_letters(text, ends[one + 1] - 1, ends[other + 1] - 1, -1)
        near = ahead + behind >= np.maximum(lengths[one], lengths[other]) - 1
        pairs.append(np.stack([one[near], other[near]]))
    one, other = np.concatenate(pairs, axis=1)
    agreed = np.stack([(counts[one][:, g] == counts[other][:, g]).all(axis=1) for g in _GROUP_MASKS])
    first = np.argmax([agreed[list(kept)].all(axis=0) for kept in AGREEMENTS], axis=0)
    return one, other, first


def count_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of ``MIN_LENGTH`` letters.

    Only A-Z are lower-cased. Occurrences are added up per batch of texts before the shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0).cast(pa.binary()):
                found.update(_WORD.findall((text.as_py() or b"").lower()))
            words = pa.array(found.keys(), pa.binary()).cast(pa.string())
            counted = pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], ["word", "n"])
            yield counted.filter(pc.greater_equal(pc.utf8_length(words), MIN_LENGTH))

    found = documents.select(text_column).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of ``words`` one edit apart, both ways round."""
    kept_letters = [
        F.expr(f"array_join(filter(letters, c -> ascii(c) % {_LETTER_GROUPS} IN {kept}), '')") for kept in AGREEMENTS
    ]
    # A block holds words of one length and those one letter longer.
    lengths = F.array(
        F.struct(F.char_length("word").alias("length"), F.lit(False).alias("longer")),
        F.struct((F.char_length("word") - 1).alias("length"), F.lit(True).alias("longer")),
    )
    blocked = (
        words.withColumn("letters", F.array_sort(F.split("word", "")))
        .select("word", "n", lengths.alias("lengths"), F.posexplode(F.array(*kept_letters)).alias("agreement", "letters"))
        .select("word", "n", "agreement", "letters", F.inline("lengths"))
        .select("word", "n", "agreement", "longer", F.xxhash64("agreement", "letters", "length").alias("block"))
    )
    # Large blocks are cut into parts, and each part meets itself and every other one.
    parts = blocked.groupBy("block").agg(
        F.ceil(F.count(F.lit(1)) / _PART_WORDS).alias("parts"), F.count_if(~F.col("longer")).alias("own_length")
    )
    dealt = (
        blocked.join(parts.where("own_length > 0"), "block")
        .withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    )
    tasks = 1 + words.count() * 2 * len(AGREEMENTS) // _TASK_ROWS

    def compare(rows: pa.Table) -> pa.Table:
        words = rows.column("word").to_pylist()
        n, agreement, longer, part, block, low, high = (
            rows.column(c).to_numpy() for c in ("n", "agreement", "longer", "part", "block", "low", "high")
        )
        order = np.lexsort((high, low, block))
        changes = np.any([np.diff(column[order]) != 0 for column in (block, low, high)], axis=0)
        members = [m for m in np.split(order, np.flatnonzero(changes) + 1) if len(m) > 1]
        sides = ((m[part[m] == low[m[0]]], m[part[m] == high[m[0]]]) for m in members)
        one, other, first = near_pairs(words, sides)
        # Each pair counts once: in the block of its first agreement and of its shorter word, and
        # in one order where a part meets itself.
        once = (first == agreement[one]) & ~(longer[one] & longer[other]) & ((part[one] != part[other]) | (one < other))
        one, other = np.concatenate([one[once], other[once]]), np.concatenate([other[once], one[once]])
        spelt = rows.column("word").combine_chunks()
        return pa.table({"word": spelt.take(pa.array(one)), "near": spelt.take(pa.array(other)), "near_n": n[other]})

    task = F.pmod(F.xxhash64("block", "low", "high"), F.lit(tasks))
    return (
        dealt.select("word", "n", "agreement", "longer", "part", "block", "low", "high", task.alias("task"))
        .groupBy("task")
        .applyInArrow(compare, "word string, near string, near_n long")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` from word to word reaches.

    Each round doubles the steps taken. A form is ``FORM_FACTOR`` times as frequent as its word, so there
    are hardly more than a dozen steps and a handful of rounds.
    """
    reached = save_scratch(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.select("word", "root").join(ahead, "root", "left")
        further = save_scratch(joined.select("word", F.coalesce("next", "root").alias("root"), "next"))
        drop_scratch(reached)
        reached = further
        if reached.where("next IS NOT NULL").isEmpty():
            return reached.select("word", "root")


def find_variants(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per word of all texts with the more frequent word it is a variant of.

    Words are runs of letters, long and frequent enough, with only A-Z lower-cased; null and empty texts have
    none. ``n`` counts occurrences, repeated rows included, and ``n_near`` the words one edit away.
    ``form`` is the most frequent of these, the first in order of code points among equals, if it
    is at least ``FORM_FACTOR`` times as frequent, and null otherwise; ``form_n`` is its count. ``root`` follows forms to
    the last, and is the word itself without a form.
    """
    words = save_scratch(count_words(documents, text_column))
    most = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), most.alias("most"))
    is_form = -F.col("most.minus_n") >= FORM_FACTOR * F.col("n")
    variants = save_scratch(
        words.join(near, "word", "left").select(
            "word",
            F.when(is_form, F.col("most.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, -F.col("most.minus_n")).alias("form_n"),
        )
    )
    roots = follow_forms(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
