"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import drop_scratch, save_scratch

# Rows with the same key that one task joins, about.
PART_ROWS = 1 << 18


def join_frequent(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``facts``, which has one row for each ``key`` and its number of rows in ``_n``.

    Rows of a key with many are dealt to several tasks, each of which gets the key's facts.
    """
    parts = F.ceil(F.col("_n") / PART_ROWS).cast("int")
    # At most one key for every PART_ROWS rows, so this table is always small.
    frequent = F.broadcast(facts.filter(parts > 1).select(key, parts.alias("_parts")))
    spread = F.pmod(F.xxhash64(*rows.columns), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = rows.join(frequent, key, "left").withColumn("_part", spread).drop("_parts")
    copied = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.join(copied.drop("_n"), [key, "_part"]).drop("_part")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node.

    ``links`` has columns ``a`` and ``b``; nodes are comparable values without nulls. In each
    round every node hands the smallest node it knows to its larger neighbours and then to its
    smaller ones, until nothing changes. Rounds grow with the logarithm of the longest path.
    Smallest neighbours are aggregated before the shuffle and no node's neighbours are gathered.
    """
    links = _ordered(links)
    state, mark = None, None
    while True:
        new = save_scratch(links)
        new_mark = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state is not None:
            drop_scratch(state)
        state = new
        if new_mark == mark:
            break
        mark = new_mark
        links = _to_smaller(_to_larger(state))
    inner = state.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return inner.union(state.select("b", "b").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller node ``b``."""
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.distinct()


def _to_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("smallest"), F.count("*").alias("_n"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("larger"))
    return _ordered(join_frequent(larger, smallest, "a").select(F.col("larger").alias("a"), F.col("smallest").alias("b")))


def _to_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"), F.count("*").alias("_n"))
    others = join_frequent(links, smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return _ordered(others.union(smallest.select("a", "smallest")))
