"""Toxicity scores by the votes of the most similar labelled documents.

Documents are vectors of word stems, weighted by count and inverse document frequency over the
distinct texts of the whole corpus. Stems that tell toxic examples from others always count,
however frequent or rare they are. Labelled examples lie in an inverted index in blocks; the index also has the
largest weight of each stem in each block. For a text these bounds tell how similar the best
example of a block can be, so blocks are visited best first and the search stops when no
block left can hold a nearer example: the nearest examples are exact. Their labels vote with
weights that grow with similarity, and they are returned as evidence.
"""

from __future__ import annotations

from collections import Counter
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import map_texts, words

# Labelled documents in the index at most, taken in the order of a hash of ids.
MAX_EXAMPLES = 3_000
# Letters of a word that make its stem. Insults are inflected and compounded at their end.
STEM_LETTERS = 4
# Stems that don't tell the labels apart must be in this share of the examples at least, and of
# the corpus at most.
MIN_SHARE, MAX_SHARE = 0.005, 0.045
# Log-likelihood ratio from which a stem tells the labels apart; chance alone reaches it for one
# stem in 10,000.
TELLING = 15.0
NEIGHBOURS = 31
BLOCK_EXAMPLES = 64
# Weight of the share of toxic examples beside the neighbours' votes.
PRIOR_VOTE = 0.01


def stem_counts(text: bytes) -> Counter[str]:
    """How often each stem occurs in a text."""
    counts: Counter[str] = Counter()
    for word, n in Counter(words(text)).items():
        counts[word.decode()[:STEM_LETTERS]] += n
    return counts


class ExampleIndex:
    """Block-max inverted index over labelled examples."""

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], idf: dict[str, float]) -> None:
        """``examples`` are (id, label, stem counts); only stems in ``idf`` count."""
        self.number = {stem: i for i, stem in enumerate(sorted(idf))}
        self.idf = np.array([idf[stem] for stem in sorted(idf)], np.float64)
        vectors = [self.vector(counts) for _, _, counts in examples]
        # Examples with the same main stem lie together, which makes the bounds of blocks tight.
        main = [int(at[np.argmax(w)]) if len(at) else -1 for at, w in vectors]
        order = sorted(range(len(examples)), key=lambda i: (main[i], examples[i][0]))
        self.ids = np.array([examples[i][0] for i in order], np.int64)
        self.labels = np.array([examples[i][1] for i in order], np.float64)
        n_blocks = -(-len(order) // BLOCK_EXAMPLES)
        self.bounds = np.zeros((len(idf), n_blocks))
        self.blocks = np.zeros((n_blocks, len(idf), BLOCK_EXAMPLES), np.float32)
        for place, i in enumerate(order):
            at, weights = vectors[i]
            block, slot = divmod(place, BLOCK_EXAMPLES)
            self.blocks[block, at, slot] = weights
            self.bounds[at, block] = np.maximum(self.bounds[at, block], weights)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of a text's stems and their weights, scaled to length 1."""
        number = self.number
        known = [(number[stem], n) for stem, n in counts.items() if stem in number]
        at = np.array([k[0] for k in known], np.int64)
        weights = np.array([k[1] for k in known], np.float64) * self.idf[at]
        return at, weights / (np.linalg.norm(weights) or 1.0)

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` most similar examples, most similar first.

        Examples without any stem of the text are left out.
        """
        at, weights = self.vector(counts)
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        if not len(at) or not len(self.ids):
            return places, cosines
        limits = weights @ self.bounds[at]
        for block in np.argsort(-limits, kind="stable").tolist():
            if limits[block] <= 0 or len(cosines) == k and limits[block] < cosines[-1]:
                break
            found = weights @ self.blocks[block, at]
            slots = np.flatnonzero(found > 0)
            places = np.concatenate([places, slots + block * BLOCK_EXAMPLES])
            cosines = np.concatenate([cosines, found[slots]])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def vote(self, counts: dict[str, int]) -> tuple[float, list[dict]]:
        """Share of the votes for label 1, and the examples that voted.

        An example's vote is the cube of its cosine. The share of label 1 among all examples
        has a small vote too, which decides where nothing similar is known.
        """
        places, cosines = self.nearest(counts)
        votes, labels = cosines**3, self.labels[places]
        prior = self.labels.mean() if len(self.labels) else 0.5
        share = (votes @ labels + PRIOR_VOTE * prior) / (votes.sum() + PRIOR_VOTE)
        evidence = zip(self.ids[places].tolist(), labels.astype(int).tolist(), cosines.tolist())
        return float(share), [{"id": i, "label": y, "cosine": c} for i, y, c in evidence]


_COUNT = T.StructType([T.StructField("stem", T.StringType()), T.StructField("n", T.LongType())])
_EVIDENCE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("cosine", T.DoubleType()),
    ]
)
_STEMS = T.StructType(
    [
        T.StructField("stems", T.MapType(T.StringType(), T.IntegerType())),
        T.StructField("digest", T.BinaryType()),
    ]
)
_FOUND = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("found", T.BinaryType())])
_RESULT = T.StructType(
    [T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(_EVIDENCE))]
)


def _digest(text: bytes) -> bytes:
    return blake2b(text, digest_size=16).digest()


def telling_stems(texts: list[tuple[int, dict[str, int]]]) -> set[str]:
    """Stems whose share of the texts differs between labels by more than chance.

    ``texts`` are (label, stem counts). Shares are compared by the log-likelihood ratio.
    """
    sizes = Counter(label for label, _ in texts)
    held = {label: Counter(stem for y, counts in texts if y == label for stem in counts) for label in (0, 1)}
    stems = sorted(held[0].keys() | held[1].keys())
    with_stem = np.array([[held[label][stem] for stem in stems] for label in (0, 1)], np.float64)
    size = np.array([[sizes[0]], [sizes[1]]], np.float64)
    ratio = np.zeros(len(stems))
    for seen in (with_stem, size - with_stem):
        expected = seen.sum(axis=0) * size / max(len(texts), 1)
        ratio += 2 * (seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))).sum(axis=0)
    return {stem for stem, r in zip(stems, ratio.tolist()) if r >= TELLING}


def _corpus_counts(documents: DataFrame, text_column: str, stems: set[str]) -> dict[str, int]:
    """Distinct texts of the whole corpus that hold each stem; '' counts all of them."""
    names = sorted(stems)

    def find(texts):
        number = {stem: i for i, stem in enumerate(names)}
        for text in texts:
            held = [number[stem] for stem in number.keys() & stem_counts(text).keys()]
            yield _digest(text), np.array(held, np.uint32).tobytes()

    def count(batches):
        n_texts, total = 0, np.zeros(len(names), np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32)
            n_texts += len(batch)
            total += np.bincount(held, minlength=len(names))
        yield pa.RecordBatch.from_pydict({"stem": ["", *names], "n": [n_texts, *total.tolist()]})

    # Equal texts hold equal stems, so any of them stands for all.
    found = map_texts(documents, [], text_column, _FOUND, lambda: find)
    distinct = found.groupBy("digest").agg(F.min("found").alias("found")).select("found")
    counts = distinct.mapInArrow(count, _COUNT).groupBy("stem").agg(F.sum("n").alias("n"))
    return {row.stem: row.n for row in counts.collect()}


def index_examples(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ExampleIndex:
    """Index of the ``documents`` that have a label of 0 or 1 in ``labels``.

    At most ``max_examples`` are used, picked by a hash of their ids, which bounds the index
    and what reaches the machine that builds it. Stem frequencies are counted over the distinct
    texts of all ``documents``, so copies of a text don't change them. Rows whose label or id is null are no examples.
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
        return lambda batch: ((dict(stem_counts(text)), _digest(text)) for text in batch)

    found = map_texts(texts, ["_id", "_label"], "_text", _STEMS, start).toArrow()
    columns = [found.column(i).to_pylist() for i in range(4)]
    columns[2] = [dict(stems) for stems in columns[2]]
    examples = sorted(zip(*columns[:3]), key=lambda e: e[:2])
    distinct = list({(digest, y): (y, stems) for _, y, stems, digest in zip(*columns)}.values())
    in_examples = Counter(stem for _, stems in distinct for stem in stems)
    telling = telling_stems(distinct)
    common = {s for s, n in in_examples.items() if n >= max(2, MIN_SHARE * len(distinct))}
    corpus = _corpus_counts(documents, text_column, common | telling)
    total = corpus.pop("", 0)
    idf = {s: float(np.log(total / n)) for s, n in corpus.items() if s in telling or n <= MAX_SHARE * total}
    return ExampleIndex(examples, idf)


def score_toxicity(
    documents: DataFrame,
    index: ExampleIndex,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The id, ``score`` and ``evidence`` of every whole text.

    The score is the share of similar labelled examples that are toxic, and the evidence lists
    them with their labels and cosines. Null and empty texts, and texts like no example, get
    the share of toxic examples and no evidence; repeated rows each get their own row.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def start():
        return lambda texts: (shared.value.vote(stem_counts(text)) for text in texts)

    return map_texts(documents, [id_column], text_column, _RESULT, start)


def drop_toxic(
    documents: DataFrame,
    index: ExampleIndex,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """The documents whose score is under ``threshold``, all columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shared.value.vote(stem_counts((t or "").encode()))[0])

    return documents.filter(score(F.col(text_column)) < threshold)
