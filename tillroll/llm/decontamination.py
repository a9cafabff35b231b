"""Finds passages of benchmark items in whole texts with one multi-pattern automaton.

Every run of ten words of an item is a pattern of one Aho-Corasick automaton over word
numbers, so a text is scanned once whatever the number of patterns. Word positions of the
matches are mapped back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts, words

# Words in a passage that counts as taken from an item.
WINDOW = 10
# Bytes of item text that one automaton covers, which takes some 100 times as much memory.
# For a larger benchmark each batch of texts is scanned with one automaton after another.
BLOCK_BYTES = 1 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class PassageAutomaton:
    """All windows of a set of items, searched for in one scan."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        self.owners: list[set[str]] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        patterns: dict[tuple[int, ...], int] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for i in range(max(1, len(ids) - window + 1) if ids else 0):
                pattern = tuple(ids[i : i + window])
                owner = patterns.setdefault(pattern, len(self.owners))
                if owner == len(self.owners):
                    self.owners.append(set())
                    self.automaton.add_word(pattern, (owner, len(pattern)))
                if item is not None:
                    self.owners[owner].add(item)
        if patterns:
            self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end excluded) that matches cover, and the items they come from."""
        ws = words(text)
        if not ws or not self.owners:
            return [], set()
        number = self.numbers.get
        ranges: list[tuple[int, int]] = []
        found: set[int] = set()
        for last, (owner, length) in self.automaton.iter(tuple([number(w, 0) for w in ws])):
            found.add(owner)
            ranges.append((last + 1 - length, last + 1))
        return ranges, set().union(*(self.owners[o] for o in found))


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ranges that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _places(text: bytes, ranges: list[tuple[int, int]]) -> Iterator[dict]:
    """Word ranges with the characters of the original text that they cover."""
    bounds = [m.span() for m in _WORD.finditer(text)] if ranges else []
    for first, end in ranges:
        start = len(text[: bounds[first][0]].decode())
        passage = text[bounds[first][0] : bounds[end - 1][1]].decode()
        yield {"word": first, "n_words": end - first, "start": start, "end": start + len(passage)}


@lru_cache(maxsize=1)
def _automaton(block: Broadcast, window: int) -> PassageAutomaton:
    """The last automaton stays in memory, so that a Python worker builds a single one once."""
    return PassageAutomaton(block.value, window)


_PASSAGE = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("word", "n_words", "start", "end")]
)
_RESULT = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("passages", T.ArrayType(_PASSAGE)),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)


def _blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Broadcast]:
    """The benchmark's items in broadcasts of bounded size."""
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + size // BLOCK_BYTES
    for block in range(count):
        mine = F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block
        rows = [(row.item, bytes(row.text)) for row in items.filter(mine).collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(rows)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """Passages of ``window`` consecutive item words in every whole text.

    One row per document: the id, ``n_words``, ``passages`` (first word and number of words,
    start and end character in the original text; overlapping ones merged) and ``items``, the
    ids of the items found, as text. An item of fewer words is looked for whole. Null and
    empty texts have no words and no passages; items without words match nothing; an item
    without id still marks its passages.
    """
    blocks = list(_blocks(benchmark, item_column, item_text_column))
    return map_texts(documents, [id_column], text_column, _RESULT, _scanner(blocks, window))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """The documents without any passage of an item, all columns unchanged."""
    scan = _scanner(list(_blocks(benchmark, item_column, item_text_column)), window)

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compute = scan()
        for texts in batches:
            found = compute([(text or "").encode() for text in texts])
            yield pd.Series([not passages for _, passages, _ in found], dtype=bool)

    return documents.filter(clean(F.col(text_column)))


def _scanner(blocks: list[Broadcast], window: int) -> Callable:
    """What a task does with its texts: number of words, passages and items of each."""

    def start():
        def compute(texts):
            scans = [(len(words(text)), [], set()) for text in texts]
            for block in blocks:
                automaton = _automaton(block, window)
                for text, (_, ranges, items) in zip(texts, scans):
                    new_ranges, new_items = automaton.scan(text)
                    ranges.extend(new_ranges)
                    items.update(new_items)
            for text, (n_words, ranges, items) in zip(texts, scans):
                yield n_words, list(_places(text, _merged(ranges))), sorted(items)

        return compute

    return start
