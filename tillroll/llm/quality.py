"""Quality scores from a logistic regression over hashed word n-grams.

Tokens are words as written and runs of punctuation, so that shouting and stray symbols count.
The model is trained online with follow-the-regularised-leader updates, which keep weights of
uninformative n-grams at exactly zero, and a text's score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts

# Weights in the model; the hash of an n-gram picks one.
BUCKETS = 1 << 18
# Labelled documents that the model learns from at most, taken in the order of a hash of ids.
MAX_EXAMPLES = 10_000
PASSES = 2

_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\x00-\x20\x7f0-9A-Za-z\x80-\xff]+")
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: bytes) -> np.ndarray:
    """Bucket of every token and of every pair of neighbouring tokens.

    All pairs of a token with itself share a bucket: repetition is a trait of its own.
    """
    tokens = _TOKEN.findall(text)
    ones = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    twos = (ones[:-1] * _PAIR + ones[1:]) * _PAIR >> np.uint64(40)
    twos[ones[:-1] == ones[1:]] = 0
    return np.concatenate([ones, twos]).astype(np.int64) % BUCKETS


class OnlineLogistic:
    """Logistic regression learned with follow-the-regularised-leader-proximal updates."""

    def __init__(self, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.05, l2: float = 0.1):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        # The last entry is the intercept.
        self.gradients, self.squares = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.gradients[at], self.squares[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        error = 1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label
        gradient = error * values
        squares = self.squares[at] + gradient**2
        pull = (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate
        self.gradients[at] += gradient - pull * weights
        self.squares[at] = squares


def example(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets with their values: counts divided by the root of their sum."""
    found, counts = np.unique(ngrams(text), return_counts=True)
    return np.append(found, BUCKETS), np.append(counts / np.sqrt(max(1, counts.sum())), 1.0)


def score(weights: np.ndarray, text: bytes) -> float:
    """Probability that a text is good; the intercept's for a text without tokens."""
    found = ngrams(text)
    total = weights[found].sum() / np.sqrt(max(1, len(found))) + weights[BUCKETS]
    return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def train(examples: Iterable[tuple[np.ndarray, np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    model = OnlineLogistic()
    for _ in range(passes):
        for at, values, label in examples:
            model.learn(at, values, label)
    return model.weights().astype(np.float32)


_SCORE = T.StructType([T.StructField("score", T.DoubleType())])
_EXAMPLE = T.StructType(
    [
        T.StructField("buckets", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.FloatType())),
    ]
)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> np.ndarray:
    """Weights learned from ``documents`` with a label of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are used, picked and ordered by a hash of their ids, so
    that a run can be repeated; only their n-grams reach the machine that trains. Rows whose
    label or id is null teach nothing. Without any examples every score is 0.5.
    """
    known = labels.filter(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_label")
    )
    picked = known.orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_examples).distinct()
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    # Of documents that share an id one is the example, so labels bound the examples.
    one = F.min_by("_text", F.xxhash64("_text")).alias("_text")
    texts = texts.join(F.broadcast(picked), "_id").groupBy("_id", "_label").agg(one)

    def start():
        return lambda batch: (tuple(x.tolist() for x in example(text)) for text in batch)

    found = map_texts(texts, ["_id", "_label"], "_text", _EXAMPLE, start)
    table = found.toArrow().combine_chunks()
    ids, labels = table.column("_id").to_pylist(), table.column("_label").to_pylist()
    buckets, values = (table.column(c).combine_chunks() for c in ("buckets", "values"))
    starts, at, value = (x.to_numpy() for x in (buckets.offsets, buckets.values, values.values))
    order = sorted(range(len(ids)), key=lambda i: (crc32(str(ids[i]).encode()), ids[i], labels[i]))
    parts = [(slice(starts[i], starts[i + 1]), labels[i]) for i in order]
    return train([(at[part], value[part], label) for part, label in parts])


def score_quality(
    documents: DataFrame,
    weights: np.ndarray,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The id and ``score`` of every whole text, the probability that it is good.

    Null and empty texts get the model's score for a text without words; repeated rows each
    get their own row; a null id stays null. The weights take 1 MB, whatever the input.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)

    def start():
        return lambda texts: ((score(model.value, text),) for text in texts)

    return map_texts(documents, [id_column], text_column, _SCORE, start)
