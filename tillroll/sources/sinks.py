"""Table sinks: replace or append a table stored as Parquet under a namespace folder.

Tables are immutable files: an update is a transform of the old table written as a new
version beside it, which the catalog then points to; an append adds files by column name.
``remove_replaced_versions`` removes the versions that this application wrote and replaced, and
``replaced_versions`` lists all that can go. A namespace is a folder ``<root>/<namespace>.db``
created on first write.
"""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import remove_folder, table_path, table_root

# Folders of table versions that this process has written.
_WRITTEN: set[str] = set()


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns the version's folder.

    Earlier versions stay as they are, so their readers are not disturbed and ``df`` may be
    made from the table itself.
    """
    folder = posixpath.join(path, f"version-{uuid.uuid4()}")
    _WRITTEN.add(folder)
    df.write.parquet(folder)
    return folder


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the version of the table at ``path`` that was completed last, if there is one."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "version-*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    latest = max(found, key=lambda done: done.getModificationTime(), default=None)
    return latest and latest.getPath().getParent().toString()


def append_rows(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Append ``df`` to the table at ``path`` by column name, keeping duplicates.

    ``columns`` is the table's column order; the batch may list them in any order.
    """
    df.select(*columns).write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path).select(*columns)


def register_table(spark: SparkSession, namespace: str, name: str, folder: str) -> None:
    """Make the version in ``folder`` the one that ``namespace.name`` means in the catalog.

    The namespace is created if missing. A table that keeps its columns is switched over in
    one step; the table is external, so no files are touched.
    """
    location = f"{table_root(spark).rstrip('/')}/{namespace}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")
    table = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(table):
        if spark.table(table).schema == spark.read.parquet(folder).schema:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def publish_table(spark: SparkSession, df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Write a new version of table ``namespace.name``, then let its name mean that version."""
    folder = write_version(df, table_path(spark, namespace, name))
    register_table(spark, namespace, name, folder)
    return spark.read.schema(df.schema).parquet(folder)


def _same_folder(location: str) -> str:
    """A folder's path without scheme and host, as catalog and listings may write them differently."""
    return urlsplit(location).path.rstrip("/")


def current_version(spark: SparkSession, namespace: str, name: str) -> str | None:
    """Folder of the version that ``namespace.name`` means in the catalog, if there is one."""
    if not spark.catalog.tableExists(f"`{namespace}`.`{name}`"):
        return None
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{name}`")
    return described.where("col_name = 'Location'").first().data_type


def replaced_versions(spark: SparkSession, namespace: str, name: str) -> list[str]:
    """Folders of all versions of a table, half-written ones included, but for the current one.

    Without a current version in the catalog none is listed, since any may still be in use.
    """
    current = current_version(spark, namespace, name)
    if current is None:
        return []
    pattern = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(table_path(spark, namespace, name), "version-*"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [version.getPath().toString() for version in found]
    return [folder for folder in folders if _same_folder(folder) != _same_folder(current)]


def remove_replaced_versions(spark: SparkSession, namespace: str, name: str) -> list[str]:
    """Remove the replaced versions of a table that this application wrote; returns the others.

    The current version is never removed. What earlier applications left behind is only
    reported, for whoever runs the storage to remove.
    """
    own = {_same_folder(folder): folder for folder in _WRITTEN}
    left = []
    for folder in replaced_versions(spark, namespace, name):
        if _same_folder(folder) in own:
            written = own[_same_folder(folder)]
            remove_folder(spark, written)
            _WRITTEN.discard(written)
        else:
            left.append(folder)
    return left
