"""Removes lines that many documents share, such as menus, footers and disclaimers."""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts
from tillroll.session import save_scratch

# Characters a line must have, and documents that must hold it, to be removed.
MIN_CHARS = 40
MIN_DOCUMENTS = 5

_KEYS = T.StructType([T.StructField("keys", T.ArrayType(T.BinaryType()))])
_LINES = T.StructType(
    [
        T.StructField("n_lines", T.LongType()),
        T.StructField("n_dropped", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """Digest of a line without white space at its ends and with A-Z lower-cased.

    None for lines shorter than ``min_chars``, which are never removed.
    """
    line = line.strip().lower()
    if len(line) < min_chars or (not line.isascii() and len(line.decode()) < min_chars):
        return None
    return blake2b(line, digest_size=16).digest()


def drop_shared_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Whole texts without the lines that at least ``min_documents`` documents hold.

    Only the document with the largest id keeps such a line. One row per document: the id,
    ``n_lines`` before, ``n_dropped`` and the remaining ``text``, lines in their old order.
    Line keys are counted after a digest of 128 bits, so only digests and ids are shuffled to
    find shared lines; the texts move once, to meet the digests they lose. A null or empty
    text is one empty line. Rows that share an id count as one document, and each gets a row.
    A row without id is no document of its own: it counts for no line and loses none.
    """

    def find_keys():
        def compute(texts):
            for text in texts:
                yield (list({k for x in text.split(b"\n") if (k := line_key(x, min_chars))}),)

        return compute

    identified = documents.filter(F.col(id_column).isNotNull())
    held = (
        map_texts(identified, [id_column], text_column, _KEYS, find_keys)
        .withColumnRenamed(id_column, "_id")
        .select("_id", F.explode("keys").alias("key"))
    )
    counts = held.groupBy("key").agg(F.count_distinct("_id").alias("n"), F.max("_id").alias("keeper"))
    # A table of its own, not the end of an aggregation: only then can Spark split the join for
    # a line that very many documents hold.
    shared = save_scratch(counts.filter(F.col("n") >= min_documents))
    lost = (
        held.join(shared, "key")
        .filter(F.col("_id") < F.col("keeper"))
        .groupBy("_id")
        .agg(F.collect_set("key").alias("_lost"))
    )
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    kept = texts.join(lost, "_id", "left").select("_id", "_lost", "_text")

    def remove():
        def compute(rows):
            for text, lost_keys in rows:
                lines = text.split(b"\n")
                gone = set(lost_keys or ())
                left = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
                yield len(lines), len(lines) - len(left), b"\n".join(left).decode()

        return compute

    return map_texts(kept, ["_id"], "_text", _LINES, remove, beside="_lost").withColumnRenamed(
        "_id", id_column
    )
