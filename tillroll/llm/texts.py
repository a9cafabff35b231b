"""Whole texts as batches of bytes, and the word definitions the text operators share.

UTF-8 encodes every character outside ASCII in bytes of 0x80 and above, so splitting and
lower-casing A-Z on bytes gives the same words as on characters, several times faster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tillroll.session import save_scratch


def _folded(byte: int) -> int:
    if ord("A") <= byte <= ord("Z"):
        return byte + 32
    is_word = ord("0") <= byte <= ord("9") or ord("a") <= byte <= ord("z") or byte >= 0x80
    return byte if is_word else ord(" ")


_FOLDED = bytes(_folded(byte) for byte in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and any non-ASCII characters."""
    return text.translate(_FOLDED).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs without ASCII white space, A-Z lower-cased."""
    return text.lower().split()


def spare_name(table: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``table`` has it."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_rows(documents: DataFrame) -> tuple[DataFrame, str]:
    """``documents`` with a number of its own for every row, and the name of that column.

    The table is written with its numbers, so every later read finds the same ones.
    """
    name = spare_name(documents, "row")
    return save_scratch(documents.withColumn(name, F.monotonically_increasing_id())), name


def map_texts(
    documents: DataFrame,
    keep: list[str],
    text: str,
    results: T.StructType,
    start: Callable[[], Callable[[list], Iterable[tuple]]],
    beside: str | None = None,
) -> DataFrame:
    """Columns ``keep`` of ``documents`` and one tuple of ``results`` for each whole text.

    ``start`` runs once in each task, where it may build an index or load a model, and
    returns the function that turns a batch of texts into result tuples. A null text
    counts as empty. With ``beside``, the function gets pairs of a text and the value of that
    column instead of texts. Rows arrive in batches that Spark bounds by rows and by bytes.
    Columns of ``documents`` that are not in ``keep`` are never read, so they cannot clash.
    """
    extra = [F.col(beside).alias("_beside")] if beside else []
    source = documents.select(*[F.col(name) for name in keep], F.col(text).alias("_text"), *extra)
    schema = T.StructType([*source.schema.fields[: len(keep)], *results.fields])
    kinds = [to_arrow_type(field.dataType) for field in results.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            texts = [t or b"" for t in batch.column(len(keep)).cast(pa.binary()).to_pylist()]
            if beside:
                texts = list(zip(texts, batch.column(len(keep) + 1).to_pylist()))
            rows = list(compute(texts))
            columns = [batch.column(i) for i in range(len(keep))]
            columns += [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return source.mapInArrow(run, schema)
