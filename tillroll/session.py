"""Session-level settings shared by jobs: where tables and checkpoints live."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

# Session conf naming the folder under which jobs publish their tables.
TABLE_ROOT_CONF = "tillroll.table.root"


def configured_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors must share.

    State that must outlive the application, such as a stream's progress, is kept directly
    under it. A session on one machine may leave it unset and then uses a folder beside its
    tables; on a cluster that would be a different disk on every machine, so it is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return posixpath.join(table_root(spark), "_checkpoints")


def save_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back, which cuts its lineage.

    Later reads don't depend on any executor. The files go when the application ends, or
    earlier through ``drop_scratch``.
    """
    spark = df.sparkSession
    folder = posixpath.join(configured_checkpoint_dir(spark), f"scratch-{uuid.uuid4()}")
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    saved = spark.read.schema(df.schema).parquet(folder)
    _SCRATCH[id(saved)] = (saved, folder)
    return saved


def drop_scratch(saved: DataFrame) -> None:
    """Remove the files of a table that ``save_scratch`` returned and nothing reads any more."""
    _, folder = _SCRATCH.pop(id(saved))
    remove_folder(saved.sparkSession, folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run has written, on whatever storage it is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


# Scratch tables of this process that have not been removed, with their folders.
_SCRATCH: dict[int, tuple[DataFrame, str]] = {}


def table_root(spark: SparkSession) -> str:
    """Folder under which published tables are written.

    ``tillroll.table.root`` when set, else the session's warehouse folder, which a
    cluster points at shared storage.
    """
    root = spark.conf.get(TABLE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root


def table_path(spark: SparkSession, namespace: str, name: str) -> str:
    """Location of table ``name`` in ``namespace`` under the table root."""
    return posixpath.join(table_root(spark), f"{namespace}.db", name)
