"""Mixes sources to target weights by balanced sampling with the cube method.

Each source gets a share of words. Its documents start with equal inclusion probabilities
that would meet the share on average. Probabilities then move, a few documents at a time, in
the direction that leaves both the expected number of words and of documents unchanged,
until they reach 0 or 1. At most two documents of each block of a source stay open. They are
decided at the end together with a small reserve, large documents first, so that small ones
make up for the words that large ones take too much or too little.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts, number_rows, spaced_words, spare_name
from tillroll.session import save_scratch

# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
# Words of the mix for each word there is, and the most often that a source is repeated.
MIX_SIZE, MAX_REPEATS = 1.5, 2.0
# Documents in a block of a source, on average.
BLOCK_DOCUMENTS = 50_000
# Documents of each source that are decided last, to make up for what others took.
RESERVE = 100

_CLOSE = 1e-9


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], mix_size: float, max_repeats: float
) -> DataFrame:
    """``source``, ``source_size``, ``n_documents`` and ``target`` words of every source.

    The total is shared by weight; what a source cannot take, at ``max_repeats`` times its
    size, goes to the others by weight. That makes each target the smaller of its limit and
    weight times one common level, and the level is the largest that any set of sources at
    their limits would imply. There is one row per source, never one per document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number, F.lit(len(weights))) + 1)
    limited = totals.withColumn("weight", weight).withColumn("limit", max_repeats * F.col("source_size"))
    every = Window.partitionBy()
    first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    at_limit = F.coalesce(F.sum("limit").over(first), F.lit(0.0))
    free_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(first), F.lit(0.0))
    level = (mix_size * F.sum("source_size").over(every) - at_limit) / free_weight
    return (
        limited.withColumn("level", level)
        .withColumn("level", F.max("level").over(every))
        .select(
            "source",
            "source_size",
            "n_documents",
            F.greatest(F.least("limit", F.col("weight") * F.col("level")), F.lit(0.0)).alias("target"),
        )
    )


def _move(sizes: list[int], chances: list[float], draw: float) -> list[float]:
    """Chances of three documents after a step that keeps their sum and the expected words.

    At least one chance becomes 0 or 1.
    """
    step = [sizes[1] - sizes[2], sizes[2] - sizes[0], sizes[0] - sizes[1]]
    if not any(step):
        step = [1, -1, 0]
    moves = [(u, c) for u, c in zip(step, chances) if u]
    forth = min((1 - c) / u if u > 0 else c / -u for u, c in moves)
    back = min(c / u if u > 0 else (1 - c) / -u for u, c in moves)
    by = forth if draw * (forth + back) < back else -back
    return [c + by * u for u, c in zip(step, chances)]


def balance(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Chances moved to 0 or 1, but for at most two documents.

    ``draws`` has a uniform number for every document.
    """
    chances = chances.copy()
    open_: list[int] = []
    for i, draw in enumerate(draws.tolist()):
        if _CLOSE < chances[i] < 1 - _CLOSE:
            open_.append(i)
        if len(open_) == 3:
            moved = _move([int(sizes[j]) for j in open_], [float(chances[j]) for j in open_], draw)
            chances[open_] = moved
            open_ = [j for j, c in zip(open_, moved) if _CLOSE < c < 1 - _CLOSE]
    decided = (chances <= _CLOSE) | (chances >= 1 - _CLOSE)
    chances[decided] = np.round(chances[decided])
    return chances


def _large_first(table: pa.Table) -> tuple[pa.Table, np.random.Generator]:
    """Rows in an order of their own, large documents first, with a generator to match.

    The same rows always give the same order and draws, so a task that runs again, or another
    layout of the input, gives the same mix.
    """
    by = ["order", "id", "text_hash"]
    table = table.sort_by([("size", "descending"), *((name, "ascending") for name in by)])
    seed = int(table.column("order")[0].as_py()) & (2**63 - 1)
    return table, np.random.default_rng(seed)


def _set_chances(table: pa.Table, chances: np.ndarray) -> pa.Table:
    return table.set_column(table.column_names.index("chance"), "chance", pa.array(chances))


def _balance_block(table: pa.Table) -> pa.Table:
    table, random = _large_first(table)
    sizes, chances = table.column("size").to_numpy(), table.column("chance").to_numpy()
    moving = np.ones(len(table), bool)
    if table.column("block")[0].as_py() == 0:
        moving[np.argsort(table.column("order").to_numpy(), kind="stable")[:RESERVE]] = False
    moved = chances.copy()
    moved[moving] = balance(sizes[moving], chances[moving], random.random(moving.sum()))
    return _set_chances(table, moved)


def land(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Decides the last open documents, which come large ones first.

    Each is taken with the chance that the words still wanted are of those still open, so that
    smaller documents make up for what a larger one took too much or too little.
    """
    wanted, left = float(sizes @ chances), float(sizes.sum())
    taken = np.zeros(len(sizes))
    for i, (size, draw) in enumerate(zip(sizes.tolist(), draws.tolist())):
        chance = wanted / left if left else 0.0
        # A document larger than all smaller ones together can't be made up for.
        fits = left >= 2 * size
        taken[i] = draw < chance if fits else wanted >= size / 2
        wanted, left = wanted - taken[i] * size, left - size
    return taken


def _land(table: pa.Table) -> pa.Table:
    table, random = _large_first(table)
    sizes, chances = table.column("size").to_numpy(), table.column("chance").to_numpy()
    return _set_chances(table, land(sizes, chances, random.random(len(table))))


def mix_sources(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    mix_size: float = MIX_SIZE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """How often a mix with balanced sources takes each document.

    One row per document: the id, ``size`` in words (runs without white space), its source's
    ``source_size`` and ``target`` words, and ``copies``, how often the document is taken whole.
    A source's words come within about one small document of its target. Null and empty texts
    have size 0; rows without source are a source of their own, named last; repeated rows are
    taken independently. The same rows give the same mix in every run.
    """
    named = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("row"),
    )
    taken = _deal_copies(named, weights, mix_size, max_repeats)
    return taken.select(F.col("id").alias(id_column), "size", "source_size", "target", "copies")


def _deal_copies(named: DataFrame, weights: tuple[float, ...], mix_size: float, max_repeats: float) -> DataFrame:
    """``mix_sources`` for columns ``id``, ``source``, ``text`` and ``row``, which is passed on.

    Chance goes by ids, sizes and texts, never by ``row``, so that the layout of a table doesn't matter.
    """
    size = T.StructType([T.StructField("size", T.LongType())])

    def start():
        return lambda texts: ((len(spaced_words(text)),) for text in texts)

    named = named.withColumn("text_hash", F.xxhash64("text"))
    sizes = save_scratch(map_texts(named, ["id", "source", "row", "text_hash"], "text", size, start))
    targets = save_scratch(source_targets(sizes, weights, mix_size, max_repeats))
    targets = targets.withColumnRenamed("source", "name")
    wanted = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    block = F.pmod(F.xxhash64("id", "size", "text_hash"), F.ceil(F.col("n_documents") / BLOCK_DOCUMENTS))
    dealt = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("whole", F.floor(wanted + _CLOSE))
        .withColumn("chance", F.greatest(wanted - F.col("whole"), F.lit(0.0)))
        .withColumn("order", F.xxhash64("id", "size", "source"))
        .withColumn("block", block)
        .select(*sizes.columns, "source_size", "target", "whole", "chance", "order", "block")
    )
    moved = save_scratch(dealt.groupBy("source", "block").applyInArrow(_balance_block, dealt.schema))
    undecided = F.col("chance").between(_CLOSE, 1 - _CLOSE)
    landed = moved.filter(undecided).groupBy("source").applyInArrow(_land, dealt.schema)
    return (
        moved.filter(~undecided)
        .union(landed)
        .withColumn("copies", (F.col("whole") + F.col("chance")).cast("long"))
    )


def take_mix(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: each document as many times as ``mix_sources`` takes it.

    All columns stay; one more, ``copy``, numbers the copies from 1. Every row is taken by itself,
    also where rows share an id or have none.
    """
    numbered, row = number_rows(documents)
    named = numbered.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.col(text_column).alias("text"),
        F.col(row).alias("row"),
    )
    taken = _deal_copies(named, WEIGHTS, MIX_SIZE, MAX_REPEATS).filter("copies > 0")
    taken = taken.select(F.col("row").alias("_row"), F.col("copies").alias("_copies"))
    joined = numbered.join(taken, numbered[row] == taken["_row"])
    copy = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    return joined.select(*[numbered[c] for c in documents.columns], copy.alias(spare_name(documents, "copy")))
