"""Drawing documents so that their word n-grams resemble those of a target collection.

N-grams fall into hashed buckets.  A bucket gains where the target uses it more than the
corpus does, a document weighs the mean gain of its n-grams, and seeded Gumbel noise turns
the highest scores into a weighted draw without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.hashing import slices
from fleetscope.llm.tables import read, saved

# Everything but ASCII letters, digits and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
LONGEST = 1          # words in the longest n-gram
FEWEST_WORDS = 20    # shorter documents are not drawn
PERCENT = 10
SEED = 2024


@dataclass(frozen=True)
class Grams:
    """The n-grams of a range of texts: the bucket and text of each, and the words of every text."""

    buckets: np.ndarray
    rows: np.ndarray
    words: np.ndarray


def text_grams(texts: pa.Array, longest: int = LONGEST, buckets: int = BUCKETS) -> Iterator[Grams]:
    """All runs of 1 to `longest` words of each text, in slices of about a megabyte.

    Words become indices into the dictionary of the slice.  An n-gram is the pair of the
    n-gram one word shorter and the next word, so each distinct one is hashed only once.
    """
    texts = texts.fill_null("")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])
    for first, last in slices(ends, 1 << 20):
        split = pc.split_pattern_regex(pc.ascii_lower(texts.slice(first, last - first)), SEPARATORS)
        row = pc.list_parent_indices(split).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = pc.list_flatten(split)
        real = pc.not_equal(flat, "")
        row = row[real.to_numpy(zero_copy_only=False)]
        encoded = flat.filter(real).dictionary_encode()
        names = [word.encode() for word in encoded.dictionary.to_pylist()]
        word = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        gram, hashes = word, np.array([zlib.crc32(name) for name in names], dtype=np.int64)
        found, rows = [hashes[gram] % buckets], [row]
        for n in range(2, longest + 1):
            whole = row[n - 1:] == row[:len(row) - n + 1]
            pairs, place = np.unique(gram[:len(gram) - 1] * len(names) + word[n - 1:], return_inverse=True)
            hashes = np.array([zlib.crc32(b" " + names[p % len(names)], int(hashes[p // len(names)])) for p in pairs.tolist()],
                              dtype=np.int64)
            gram = place
            found.append(hashes[gram][whole] % buckets)
            rows.append(row[n - 1:][whole])
        yield Grams(np.concatenate(found), np.concatenate(rows), np.bincount(row, minlength=last - first))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many n-grams of a column of texts fall into each bucket.

    A task sends one row for each bucket that it met, and the driver gets `buckets` rows at most.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for grams in text_grams(batch.column(0), longest, buckets):
                total += np.bincount(grams.buckets, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _weigher(gains: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, words = [], [], []
            for grams in text_grams(batch["text"], longest, len(gains)):
                order = np.argsort(grams.rows, kind="stable")
                cuts = np.searchsorted(grams.rows[order], np.arange(len(grams.words) + 1))
                reached = np.concatenate([[0], np.cumsum(gains[grams.buckets[order]])])[cuts]
                sizes.append(np.diff(cuts))
                sums.append(np.diff(reached))
                words.append(grams.words)
            size, total = (np.concatenate(part or [np.zeros(0, dtype=np.int64)]) for part in (sizes, sums))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(size), pa.array(total // np.maximum(size, 1)),
                 pa.array(np.concatenate(words or [size]))], names=["doc_id", "n_features", "weight", "n_words"])

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = LONGEST, buckets: int = BUCKETS,
             fewest_words: int = FEWEST_WORDS, seed: int = SEED) -> DataFrame:
    """`doc_id`, `n_features`, `weight`, `score` and `rank` of every row of `docs`; undrawn rows have no rank.

    `percent` of the documents with at least `fewest_words` words are drawn, rounded down.
    Null texts count as empty and weigh 0.  A row with a null id gets the noise of an empty
    id.  Rows that repeat an id are documents of their own and take ranks next to each
    other.  Other columns are not read.  An empty table gives an empty result, and an
    empty target prefers rare words.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets), bucket_counts(target.select("text"), longest, buckets))
    weighed = texts.mapInArrow(_weigher(gains, longest), "doc_id long, n_features long, weight long, n_words long")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "scores")

    # Scores are whole numbers in a range that does not grow with the corpus, so one task can
    # order the distinct ones; documents are numbered within their score.
    fit = F.col("n_words") >= fewest_words
    levels = scored.where(fit).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    quota = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    reached = (levels.select(F.col("score").alias("level"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"), quota.alias("quota"))
               .where("above < quota"))
    placed = scored.join(F.broadcast(reached), (F.col("score") == F.col("level")) & fit, "left")
    number = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = placed.where("above is not null").withColumn("rank", F.col("above") + number)
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= F.col("quota"), F.col("rank")))
    rest = placed.where("above is null").withColumn("rank", F.lit(None).cast("long"))
    return drawn.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def run_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn to resemble the benchmark texts, among all documents."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
