"""Schema-checked readers for the raw source tables.

Each source is one Parquet file or folder named ``<table>.parquet`` under a source
folder. Reading compares the schemas of all its files (from their footers, no data is
read) with the declared one and fails on any difference in column names or types,
rather than letting a reader coerce values silently. The data is then read with the
declared schema, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import posixpath

from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources.schemas import SOURCE_SCHEMAS


# Footers that are read at the same time.
PARALLEL_FOOTERS = 16


class SchemaMismatchError(ValueError):
    """A source file's columns or types differ from its declared schema."""


def source_path(source_dir: str, table: str) -> str:
    return posixpath.join(source_dir, f"{table}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatchError`` unless names and types match in order."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatchError(
            f"{table}: file schema {found.simpleString()} differs from declared "
            f"{declared.simpleString()}"
        )


def check_each_file(spark: SparkSession, path: str, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatchError`` if any file of a table lacks a declared column.

    The merged schema of all files can't show this. Only footers are read.
    """
    files = spark.read.schema(declared).parquet(path).inputFiles()
    if len(files) > 1:
        with ThreadPoolExecutor(max_workers=PARALLEL_FOOTERS) as pool:
            for found in pool.map(lambda file: spark.read.parquet(file).schema, files):
                check_schema(found, declared, table)


def read_source(
    spark: SparkSession,
    source_dir: str,
    table: str,
    schema: T.StructType | None = None,
    verify: bool = True,
    verify_each_file: bool = False,
) -> DataFrame:
    """Read raw table ``table`` from ``source_dir`` with its declared schema.

    With ``verify_each_file`` a part file that lacks a column fails too, instead of giving NULLs.
    """
    declared = schema if schema is not None else SOURCE_SCHEMAS[table]
    path = source_path(source_dir, table)
    if verify:
        # Merging reads the footer of every file, as tasks, and fails where types differ.
        try:
            found = spark.read.option("mergeSchema", True).parquet(path).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMA" not in str(error):
                raise
            raise SchemaMismatchError(f"{table}: its files have different schemas") from error
        check_schema(found, declared, table)
        if verify_each_file:
            check_each_file(spark, path, declared, table)
    return spark.read.schema(declared).parquet(path)
