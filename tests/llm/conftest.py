import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        # Names that the operators use for columns of their own.
        T.StructField("score", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("copy", T.StringType()),
    ]
)


@pytest.fixture()
def documents(spark):
    """Makes a table of documents from (id, text) or (id, text, source) rows."""

    def make(rows):
        rows = [(*row, *[None] * (3 - len(row)), "s", "d", "c") for row in rows]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)

    return make
