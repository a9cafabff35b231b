"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

Each hash function gives two signature values, the smallest and the largest hash of a
document's shingles, so half as many hash evaluations fill a signature. Signature values are
grouped in bands, and documents that agree on a whole band are candidates. Texts of the
candidates are then compared as full sets, cluster by cluster. A cluster is compared in
blocks of bounded size, two at a time, and only links that join documents not yet joined are
passed on, never all pairs.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from tillroll.llm.components import connected_components, join_frequent
from tillroll.llm.texts import map_texts, number_rows, spaced_words
from tillroll.session import save_scratch

SHINGLE_WORDS = 5
# Documents are linked when 100 times the shingles they share is at least this many times the
# shingles they have together.
MIN_PERCENT = 80
# A pair of similarity 0.8 agrees on no band with probability (1 - 0.8^5)^32 = 3e-6.
HASHES, BAND_VALUES = 80, 5
# Shingles in a block of a cluster, on average; comparing two blocks takes some 100 MB.
BLOCK_SHINGLES = 1 << 20

_SEEDS = np.random.default_rng(20_240_607)
_WORD_FACTORS = _SEEDS.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_HASH_FACTORS = _SEEDS.integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text_words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words.

    Fewer words than that are one run; no words give no shingles.
    """
    size = min(size, len(text_words))
    if not size:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, text_words), np.uint64, len(text_words))
    count = len(codes) - size + 1
    runs = np.full(count, size, np.uint64)
    for i in range(size):
        runs += codes[i : i + count] * _WORD_FACTORS[i]
        runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def band_keys(hashes: np.ndarray) -> list[bytes]:
    """Digests of the bands of a min-max signature; none for an empty set."""
    if not len(hashes):
        return []
    smallest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    largest = np.zeros(HASHES, np.uint64)
    for i in range(0, len(hashes), 1024):  # what one step makes stays in the CPU's cache
        permuted = hashes[None, i : i + 1024] * _HASH_FACTORS[:, None]
        np.minimum(smallest, permuted.min(axis=1), out=smallest)
        np.maximum(largest, permuted.max(axis=1), out=largest)
    bands = np.concatenate([smallest, largest]).reshape(-1, BAND_VALUES)
    return [
        blake2b(band.tobytes(), digest_size=12, salt=number.to_bytes(2, "big")).digest()
        for number, band in enumerate(bands)
    ]


class _Sets:
    """Full shingle sets with the sets that hold each shingle."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray) -> None:
        self.members = members
        joined = np.concatenate([sets[m] for m in members])
        owners = np.repeat(np.arange(len(members)), [len(sets[m]) for m in members])
        order = np.argsort(joined, kind="stable")
        self.holders = owners[order]
        self.shingles, self.starts = np.unique(joined[order], return_index=True)
        self.starts = np.append(self.starts, len(joined))
        self.sizes = np.array([len(sets[m]) for m in members])

    def linked_to(self, one: np.ndarray, percent: int) -> np.ndarray:
        """Members whose similarity with the set ``one`` is high enough."""
        at = np.searchsorted(self.shingles, one)
        at[at == len(self.shingles)] = 0
        at = at[self.shingles[at] == one]
        counts = self.starts[at + 1] - self.starts[at]
        ends = np.cumsum(counts)
        places = np.arange(ends[-1] if len(ends) else 0)
        places += np.repeat(self.starts[at] - (ends - counts), counts)
        shared = np.bincount(self.holders[places], minlength=len(self.members))
        union = self.sizes + len(one) - shared
        return self.members[100 * shared >= percent * union]


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all links between them would.

    Sets are visited breadth first: each is compared with those not reached yet only, and the
    index over these is built anew whenever half of them have been reached.
    """
    waiting = np.ones(len(sets), bool)
    index, links = _Sets(sets, np.arange(len(sets))), []
    left = len(sets)
    for root in range(len(sets)):
        queue = [root] if waiting[root] else []
        left -= len(queue)
        waiting[root] = False
        while queue and left:
            one = queue.pop()
            if left * 2 < len(index.members):
                index = _Sets(sets, np.flatnonzero(waiting))
            near = index.linked_to(sets[one], percent)
            near = near[waiting[near]]
            waiting[near] = False
            left -= len(near)
            queue.extend(near.tolist())
            links.extend((one, other) for other in near.tolist())
    return links


_FEATURES = T.StructType(
    [
        T.StructField("n_shingles", T.LongType()),
        T.StructField("same", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.BinaryType())),
    ]
)


def _features(documents: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """Size of the shingle set, a digest that equal word sequences share, and band keys."""

    def start():
        def compute(texts):
            for text in texts:
                ws = spaced_words(text)
                hashes = shingles(ws, size)
                yield len(hashes), blake2b(b" ".join(ws), digest_size=16).digest(), band_keys(hashes)

        return compute

    found = map_texts(documents, [id_column], text_column, _FEATURES, start)
    return found.withColumnRenamed(id_column, "id")


def _links_within(clusters: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links ``a`` - ``b`` inside clusters of ``id``, ``cluster``, ``n_blocks``, ``text``."""
    block = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    # A document meets its own block and every other one: it is sent to each pair of blocks
    # that has its own.
    dealt = clusters.withColumn("own", block).withColumn("other", other)
    dealt = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def confirm(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_pylist()
        texts = table.column("text").cast(pa.binary()).to_pylist()
        sets = [shingles(spaced_words(text), size) for text in texts]
        links = spanning_links(sets, percent)
        return pa.table({c: pa.array([ids[x[i]] for x in links], pa.int64()) for i, c in enumerate("ab")})

    return (
        dealt.select("cluster", "low", "high", "id", "text")
        .groupBy("cluster", "low", "high")
        .applyInArrow(confirm, "a long, b long")
    )


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Groups of documents that near-duplicate links connect, over whole texts.

    One row per document: the id, ``n_shingles``, ``component_id`` (smallest id its links
    reach, itself included) and ``kept``, true where that is its own id. Words are runs
    without white space, A-Z lower-cased; a document with fewer words than a shingle has one.
    Null and empty texts have no shingles and no links. Rows that share an id count as one
    document, and each gets a row. Rows without id are linked with nothing: their component
    is null and they are kept.
    """
    features = save_scratch(_features(documents, id_column, text_column, shingle_words))
    usable = features.filter("n_shingles > 0 and id is not null")
    # Equal word sequences: one of them stands for all from here on.
    copies = usable.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("_n"))
    equal = join_frequent(usable.select("id", "same"), copies, "same").filter("id <> first")
    equal = equal.select(F.col("id").alias("a"), F.col("first").alias("b"))
    firsts = usable.join(copies.select("same", F.col("first").alias("id")), ["same", "id"])
    keys = firsts.select("id", F.explode("bands").alias("band"))
    meeting = keys.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count("*").alias("_n"))
    candidates = join_frequent(keys, meeting.filter("least < most"), "band").filter("id <> least")
    clusters = connected_components(candidates.select(F.col("id").alias("a"), F.col("least").alias("b")))
    clusters = save_scratch(clusters.withColumnsRenamed({"node": "id", "component": "cluster"}))
    sizes = usable.groupBy("id").agg(F.max("n_shingles").alias("n"))
    blocks = (
        clusters.join(sizes, "id")
        .groupBy("cluster")
        .agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("n_blocks"), F.count("*").alias("_n"))
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = join_frequent(clusters, blocks, "cluster").join(texts, "id")
    links = _links_within(texts, shingle_words, min_percent)
    groups = connected_components(links.union(equal))
    return (
        features.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component_id", F.coalesce("component", "id"))
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, all columns unchanged.

    Every row is a document of its own, also where rows share an id. Rows without id are kept.
    """
    numbered, row = number_rows(documents)
    found = find_near_duplicates(numbered.filter(F.col(id_column).isNotNull()), row, text_column)
    linked = found.filter(~F.col("kept")).select(F.col(row).alias("_row"), F.col("component_id").alias("_group"))
    linked = save_scratch(linked.union(linked.select("_group", "_group").distinct()))
    ids = numbered.select(F.col(row).alias("_row"), F.col(id_column).alias("_id"))
    first = linked.join(ids, "_row").groupBy("_group").agg(F.min(F.struct("_id", "_row")).alias("first"))
    dropped = linked.select("_row").join(first.select("first._row"), "_row", "left_anti")
    return numbered.join(dropped, numbered[row] == dropped["_row"], "left_anti").drop(row)
