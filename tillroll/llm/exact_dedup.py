"""Exact deduplication against an index of known texts that is a minimal perfect hash.

The index holds the distinct digests of texts seen so far, split by digest into blocks. Each
block is one row with a minimal perfect hash: as many slots as digests, each slot with the
full digest, the document that stays and the number of copies. Rows of documents meet the
block of their digest in a stream: a lookup is one slot, and it counts only if all bytes of the
digest agree. Documents that the index doesn't know are grouped among themselves.

Within one table the half with the larger ids is indexed first, since of equal texts the one
with the largest id stays: what the other half has in common with it can't stay.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts, spare_name
from tillroll.session import save_scratch

# Digests in a block, on average. A block takes some 100 bytes for each.
BLOCK_DIGESTS = 4096
# Documents of a block that one task looks up. A block with more of them, such as one with a
# text that makes up a third of all rows, is copied to as many tasks as that takes.
PART_ROWS = 1 << 14

_DIGEST = T.StructType([T.StructField("digest", T.BinaryType())])
# Stands for a missing id in a slot.
_NO_ID = -(1 << 63)
_BLOCK = "block int, seeds binary, digests binary, keepers binary, copies binary"


def _mixed(digests: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A hash of 64 bits of each digest (rows of 4 numbers), another one for each seed."""
    x = digests[:, 0] + (digests[:, 1] | np.uint64(1)) * np.asarray(seed, np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a minimal perfect hash of distinct digests, and the slot of each digest.

    Digests are dealt to groups of about four. Largest first, each group takes the first seed
    that sends all its digests to free slots.
    """
    n = len(digests)
    seeds = np.zeros(max(1, n // 4), np.uint64)
    group = (digests[:, 2] % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[order], np.arange(len(seeds) + 1))
    slots, taken = np.zeros(n, np.int64), np.zeros(n, bool)
    for g in np.argsort(-np.diff(bounds), kind="stable"):
        members = order[bounds[g] : bounds[g + 1]]
        if not len(members):
            break
        tried = 0
        while True:
            trial = np.arange(tried, tried + 64, dtype=np.uint64)
            places = np.stack([_mixed(digests[[m]], trial) % np.uint64(n) for m in members])
            places = places.astype(np.int64)
            free = ~taken[places].any(axis=0)
            if len(members) > 1:
                free &= (np.diff(np.sort(places, axis=0), axis=0) != 0).all(axis=0)
            if free.any():
                hit = int(np.argmax(free))
                seeds[g] = tried + hit
                slots[members] = places[:, hit]
                taken[places[:, hit]] = True
                break
            tried += 64
    return seeds, slots


def find_slots(seeds: np.ndarray, n: int, digests: np.ndarray) -> np.ndarray:
    """The only slot in which each digest can be."""
    own = seeds[(digests[:, 2] % np.uint64(len(seeds))).astype(np.int64)]
    return (_mixed(digests, own) % np.uint64(n)).astype(np.int64)


def text_digests(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``digest``, the SHA-256 of the whole text with A-Z lower-cased."""

    def start():
        return lambda texts: ((sha256(text.lower()).digest(),) for text in texts)

    digests = map_texts(documents, [id_column], text_column, _DIGEST, start)
    return digests.select(F.col(id_column).alias("id"), "digest")


def _numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _build_block(key: tuple, table: pa.Table) -> pa.Table:
    digests = table.column("digest").to_pylist()
    seeds, slots = perfect_hash(_numbers(digests))
    by_slot = np.argsort(slots)
    ordered = [table.column(c).to_numpy()[by_slot].tobytes() for c in ("keeper", "copies")]
    row = [seeds.tobytes(), b"".join(digests[i] for i in by_slot), *ordered]
    return pa.table(
        {"block": pa.array([key[0].as_py()], pa.int32())}
        | {name: [value] for name, value in zip(("seeds", "digests", "keepers", "copies"), row)}
    )


def distinct_digests(digests: DataFrame) -> DataFrame:
    """Each ``digest`` with ``keeper``, its largest id, and ``copies``, its number of rows."""
    return digests.groupBy("digest").agg(
        F.max(F.coalesce("id", F.lit(_NO_ID))).alias("keeper"), F.count("*").alias("copies")
    )


class DigestIndex:
    """Blocks of an index, and the blocks whose documents are spread over several parts."""

    def __init__(self, known: DataFrame) -> None:
        """Indexes ``digest``, ``keeper`` and ``copies``, one row for each distinct digest."""
        self.n_blocks = 1 + known.count() // BLOCK_DIGESTS
        known = known.withColumn("block", self.block(F.col("digest")))
        # At most one block for every PART_ROWS documents, so this table is always small.
        self.parts = (
            known.groupBy("block")
            .agg(F.ceil(F.sum("copies") / PART_ROWS).cast("int").alias("parts"))
            .filter("parts > 1")
        )
        self.blocks = known.groupBy("block").applyInArrow(_build_block, _BLOCK)

    def block(self, digest: Column) -> Column:
        return F.pmod(F.xxhash64(digest), F.lit(self.n_blocks)).cast("int")

    def look_up(self, digests: DataFrame) -> DataFrame:
        """``id``, ``digest`` and, for known digests, ``keep_id``, ``copies`` and ``kept``.

        ``kept`` is true for one row of each known digest among ``digests``: the first with
        the id that stays. It is null, like the other two, where the digest is not known.
        """
        parts, n = F.broadcast(self.parts), F.coalesce("parts", F.lit(1))
        rows = digests.withColumn("block", self.block(F.col("digest"))).join(parts, "block", "left")
        rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), n)).drop("parts")
        blocks = self.blocks.join(parts, "block", "left")
        blocks = blocks.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))
        return (
            rows.groupBy("block", "part")
            .cogroup(blocks.drop("parts").groupBy("block", "part"))
            .applyInArrow(_look_up, "id long, digest binary, keep_id long, copies long, kept boolean")
        )


def _look_up(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """One part of a block's documents, each looked up in its slot."""
    digests, ids = rows.column("digest").to_pylist(), rows.column("id").to_pylist()
    found: list[tuple] = [(None, None, None)] * len(ids)
    if len(ids) and len(blocks):
        block = {name: blocks.column(name)[0].as_py() for name in blocks.column_names}
        keepers = np.frombuffer(block["keepers"], np.int64).tolist()
        copies = np.frombuffer(block["copies"], np.int64).tolist()
        seeds = np.frombuffer(block["seeds"], np.uint64)
        slots = find_slots(seeds, len(keepers), _numbers(digests)).tolist()
        staying = set()
        for i, (digest, slot) in enumerate(zip(digests, slots)):
            if block["digests"][32 * slot : 32 * slot + 32] == digest:
                keeper = None if keepers[slot] == _NO_ID else keepers[slot]
                stays = ids[i] == keeper and slot not in staying
                if stays:
                    staying.add(slot)
                found[i] = keeper, copies[slot], stays
    columns = zip(("keep_id", "copies", "kept"), (pa.int64(), pa.int64(), pa.bool_()), range(3))
    return pa.table(
        {"id": rows.column("id"), "digest": rows.column("digest")}
        | {name: pa.array([f[i] for f in found], kind) for name, kind, i in columns}
    )


def find_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Groups of equal texts, A-Z lower-cased: of each group the row with the largest id stays.

    One row per document: the id, ``digest`` of the text, ``keep_id``, ``copies`` (rows in the
    group) and ``kept``. Null and empty texts are equal. Of rows that share both id and text
    one stays. A row without id stays only if no copy has an id.
    """
    digests = save_scratch(text_digests(documents, id_column, text_column))
    middle = digests.agg(F.percentile_approx("id", 0.5)).first()[0]
    later = F.coalesce(F.col("id") >= F.lit(middle), F.lit(False))
    known = save_scratch(distinct_digests(digests.filter(later)))
    found = save_scratch(DigestIndex(known).look_up(digests.filter(~later)))
    # Repeats only add to the copies of a known text; who stays is settled.
    repeats = found.filter("copies is not null").groupBy("digest").agg(F.count("*").alias("more"))
    known = known.join(repeats, "digest", "left").select(
        "digest", "keeper", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies")
    )
    fresh = distinct_digests(found.filter("copies is null"))
    whole = DigestIndex(save_scratch(known.union(fresh)))
    return whole.look_up(digests).withColumnRenamed("id", id_column)


def find_copies_of_known(
    documents: DataFrame,
    known: DigestIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """As ``find_copies`` for a new batch, of which nothing stays that ``known`` has already.

    ``copies`` counts the known rows for texts that are known and the rows of the batch for
    the others, which are grouped among themselves.
    """
    digests = save_scratch(text_digests(documents, id_column, text_column))
    found = save_scratch(known.look_up(digests))
    repeats = found.filter("keep_id is not null or copies is not null")
    fresh = found.filter("copies is null").select("id", "digest")
    repeats = repeats.withColumn("kept", F.lit(False))
    grouped = DigestIndex(distinct_digests(fresh)).look_up(fresh)
    return repeats.unionByName(grouped).withColumnRenamed("id", id_column)


def drop_copies(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``documents``, all columns unchanged, that stay by ``find_copies``."""
    digest = spare_name(documents, "digest")
    field = T.StructType([T.StructField(digest, T.BinaryType())])
    staying = find_copies(documents, id_column, text_column).filter("kept")
    staying = staying.select(F.col(id_column).alias("_id"), F.col("digest").alias("_digest"))

    def start():
        return lambda texts: ((sha256(text.lower()).digest(),) for text in texts)

    marked = map_texts(documents, documents.columns, text_column, field, start)
    same = marked[id_column].eqNullSafe(staying["_id"]) & (marked[digest] == staying["_digest"])
    return marked.join(staying, same, "left_semi").dropDuplicates([id_column, digest]).drop(digest)
