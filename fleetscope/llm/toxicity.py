"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The weights are learned with FTRL-proximal: every coordinate has its own learning rate, and
an L1 penalty keeps most of them at exactly zero.  What is left is a short sorted table that
travels to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.hashing import mixed, word_hashes
from fleetscope.llm.tables import read

BITS = 20
MAX_LABELLED = 10_000
MAX_TRAIN_BYTES = 64 << 20
THRESHOLD = 0.5

_SECOND = np.uint64(0xA24BAED4963EE407)
_SKIPPED = np.uint64(0x9FB21C651E98DF25)


def _features(words: np.ndarray, bounds: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a range of rows and the row of each.

    Features are the words, the pairs of neighbours, and the pairs with one word between.
    """
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    top = np.uint64(64 - bits)
    parts, rows = [mixed(words) >> top], [row]
    for gap, salt in ((1, _SECOND), (2, _SKIPPED)):
        if len(words) > gap:
            inside = row[gap:] == row[:-gap]
            parts.append(mixed(words[:-gap] * salt + words[gap:])[inside] >> top)
            rows.append(row[gap:][inside])
    return np.concatenate(parts).astype(np.int64), np.concatenate(rows)


@dataclass(frozen=True)
class Model:
    """Non-zero weights by feature, and the bias."""

    bits: int
    places: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text; null and empty texts score by the bias alone."""
        dense = np.zeros(1 << self.bits, dtype=np.float32)
        dense[self.places] = self.weights
        out = np.zeros(len(texts))
        for first, last, words, bounds in word_hashes(texts, lower=True):
            places, rows = _features(words, bounds, self.bits)
            known = dense[places] != 0
            found = np.unique(rows[known] << self.bits | places[known])
            out[first:last] = np.bincount(found >> self.bits, dense[found & (len(dense) - 1)], minlength=last - first)
        return 1 / (1 + np.exp(-np.clip(out + self.bias, -35, 35)))


def fit(texts: pa.Array, labels: np.ndarray, bits: int = BITS, alpha: float = 2.0, beta: float = 1.0,
        l1: float = 6.0, l2: float = 0.1, epochs: int = 5, seed: int = 3) -> Model:
    """Learn from labelled texts, one at a time, in a seeded order for each epoch.

    A feature counts once for each text, however often it occurs.  With no labelled rows
    the model scores every text 0.5; with one label only, near that one.
    """
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    found_in: list[np.ndarray] = []
    for first, last, words, bounds in word_hashes(texts, lower=True):
        places, rows = _features(words, bounds, bits)
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(last - first + 1))
        found_in.append(np.concatenate([np.append(np.unique(places[order[cuts[i]:cuts[i + 1]]]), size).astype(np.int32)
                                        for i in range(last - first)]))
    # one array for all texts; each text's features end with the bias
    features = np.concatenate(found_in or [np.zeros(0, dtype=np.int32)])
    del found_in
    ends = np.flatnonzero(features == size) + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)

    def weights(at: np.ndarray) -> np.ndarray:
        # the bias, at the last place, is not penalised
        penalty = np.where(at == size, 0.0, l1)
        short = np.abs(z[at]) <= penalty
        return np.where(short, 0.0, (np.sign(z[at]) * penalty - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(ends)):
            at = features[starts[i]:ends[i]]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            squared = gradient * gradient
            z[at] += gradient - (np.sqrt(n[at] + squared) - np.sqrt(n[at])) / alpha * w
            n[at] += squared
    final = weights(np.arange(size + 1))
    places = np.flatnonzero(final[:size])
    return Model(bits, places, final[places].astype(np.float32), float(final[size]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                    max_rows: int = MAX_LABELLED, max_bytes: int = MAX_TRAIN_BYTES) -> DataFrame:
    """`text` and a 0/1 `label` to learn from: a bounded sample of the labelled rows, in one partition.

    Rows come in the order of a hash of their id, up to `max_rows`; texts over four times
    the average room of `max_bytes / max_rows` are left out.  Rows that `held_out` marks are
    never used, and a document with both labels counts as 1.
    """
    marked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes // max_rows * 4)
            .join(F.broadcast(marked), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max_rows).select("text", "label"))


def held_out() -> Column:
    """Whether a row is kept from learning, to measure with: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that a text is toxic, to every row.

    Nothing but the text is looked at.  Null and empty texts get the score of the bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxic_score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return docs.withColumn("score", toxic_score(F.col(text_col)))


def _learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights learned from all labelled rows of a partition, as one row."""
    rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
    model = fit(rows["text"].combine_chunks(), rows["label"].to_numpy())
    yield pa.RecordBatch.from_pydict({"places": [model.places.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]})


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn in one task from the bounded sample, so that only the weights reach the driver."""
    found = labelled_sample(docs, labels).mapInArrow(_learned, "places binary, weights binary, bias double").collect()
    if not found:
        return Model(BITS, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32), 0.0)
    return Model(BITS, np.frombuffer(found[0]["places"], dtype=np.int64), np.frombuffer(found[0]["weights"], dtype=np.float32),
                 found[0]["bias"])


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below the threshold, with their columns unchanged."""
    scored = score(docs.select(F.struct("*").alias("row"), "text"), train(docs, labels))
    return scored.where(F.col("score") < threshold).select("row.*")


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score and verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
