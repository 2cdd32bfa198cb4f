"""Near duplicates by MinHash with tensored banding.

Two small collections of bands are computed for each text.  The keys of the hash tables are
all pairs of a band from the first and a band from the second collection, so 64 tables need
16 bands; a lower threshold takes more.  Texts that meet in a table are compared on their
full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.hashing import mixed, window_hashes, word_hashes
from fleetscope.llm.tables import read, saved
from fleetscope.operators.relational import broadcast_if_small

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
BAND_HASHES = 2      # minimum hashes in each band
MISSED = 1e-4        # chance that two texts just at the threshold meet in no table
SKETCH_BITS = 256
SKETCH_DEVIATIONS = 5.5   # a few in a million pairs at the threshold go beyond
PARITY_WORDS = 16         # of 64 bits each

_NO_WORDS = "no words"


def bands_needed(similar_percent: int) -> int:
    """Bands in each of the two collections, so that similar texts share one of either."""
    unequal = 1 - (similar_percent / 100) ** BAND_HASHES
    return max(1, math.ceil(math.log(MISSED / 2) / math.log(unequal))) if unequal else 1


def most_different_bits(similar_percent: int) -> int:
    """Sketch bits in which similar texts differ at most: some deviations above the mean."""
    chance = (1 - similar_percent / 100) / 2
    return int(SKETCH_BITS * chance + SKETCH_DEVIATIONS * math.sqrt(SKETCH_BITS * chance * (1 - chance)))


def shingles(texts: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A text with fewer words than a shingle has one, the whole sequence; one without words has none.
    """
    for first, last, words, bounds in word_hashes(texts, lower=True):
        windows = window_hashes(words, length)
        for i in range(last - first):
            start, end = bounds[i], bounds[i + 1]
            if end - start >= length:
                yield np.unique(windows[start:end - length + 1])
            else:
                yield window_hashes(words[start:end], end - start) if end > start else words[:0]


def sketch_bits(found: np.ndarray) -> list[int]:
    """A bit of the least hash in each 256th of the range, as four numbers."""
    place = (found >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    bits = np.zeros(256, dtype=np.uint8)
    bits[place[first]] = found[first] & np.uint64(1)
    return np.packbits(bits).view(np.int64).tolist()


def _sketcher(n_bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the sketches of texts, with `n_bands` bands in each of the two collections."""
    seeds = mixed(np.arange(1, 2 * n_bands * BAND_HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands, bits = [], [], [], []
            for found in shingles(batch["text"]):
                sizes.append(len(found))
                if not len(found):
                    digests.append(_NO_WORDS)
                    bands.append(None)
                    bits.append(None)
                    continue
                digests.append(f"{len(found)}-{int(found.sum(dtype=np.uint64)):x}-{int(mixed(found).sum(dtype=np.uint64)):x}")
                # a product with an odd number orders the set anew for each seed
                low = np.array([(found * seed).min() for seed in seeds])
                pair = low.reshape(-1, BAND_HASHES)
                bands.append(mixed(pair[:, 0] * np.uint64(3) + mixed(pair[:, 1])).view(np.int64).tolist())
                bits.append(sketch_bits(found))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "bands", "bits"])

    return sketch


def table_keys(bands: Column, n_bands: int) -> Column:
    """The key of a text in each table: one band of either collection, and their places."""
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), lambda i: F.transform(
        F.sequence(F.lit(n_bands), F.lit(2 * n_bands - 1)),
        lambda j: F.xxhash64(i, j, F.get(bands, i), F.get(bands, j)))))


def _similarity_test(similar_percent: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        """Whether two texts share enough of their shingles."""
        out = []
        for a, b in zip(shingles(left), shingles(right)):
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= similar_percent * (len(a) + len(b) - common))
        return pa.array(out, pa.bool_())

    return similar


def _confirmed(pairs: DataFrame, texts: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs `a`, `b` whose full shingle sets are similar enough, saved."""
    pairs = saved(pairs, "pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = saved(texts.join(broadcast_if_small(named, max_rows=200_000), "doc_id", "left_semi")
                  .dropDuplicates(["doc_id"]), "pair-texts")
    similar = F.arrow_udf(_similarity_test(similar_percent), "boolean")
    return saved(pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
                 .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
                 .where(similar("text_a", "text_b")).select("a", "b"), "confirmed")


def components(links: DataFrame) -> DataFrame:
    """`id` and `component` (its smallest reachable id) of every id in the links `a`, `b`.

    Each pass takes the smallest label among neighbours and then the label of that label, so
    long chains shrink quickly.
    """
    both = saved(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "id"), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near")))
        lower = labels.join(near, labels["id"] == near["a"]).select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("label").alias("further"))
        passed = saved(lower.join(jump, "label").select("id", "old", F.least("label", "further").alias("label")), "labels")
        labels = passed.select("id", "label")
        if passed.where("old <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every shingle of every text as a row, some hundred thousand at a time."""
    for batch in batches:
        ids, found, waiting = [], [], 0
        for row, values in enumerate(shingles(batch["text"])):
            ids.append(np.full(len(values), row))
            found.append(values.view(np.int64))
            waiting += len(values)
            if waiting > 1 << 17 or row == len(batch) - 1:
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(np.concatenate(ids))), pa.array(np.concatenate(found))],
                                                 names=["id", "shingle"])
                ids, found, waiting = [], [], 0


def _parities(rows: DataFrame) -> DataFrame:
    """1,024 bits for each text: whether an odd number of its shingles falls on a bit.

    Every shingle that only one of two texts has turns one bit.  Texts with more bits apart than similar texts
    may have shingles apart are therefore not similar, without exception.
    """
    bit, word = F.expr("shiftleft(1L, cast(shingle & 63 as int))"), F.expr("shiftright(shingle, 6) & 15")
    words = [F.bit_xor(F.when(word == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(PARITY_WORDS)]
    return rows.groupBy("id").agg(F.array(*words).alias("parities"))


def _sharing_rare_shingles(apart: DataFrame, texts: DataFrame, similar_percent: int) -> DataFrame:
    """Texts of different parts that can be similar, with sizes and sketch bits.

    Put the shingles of all sets in one order, rarest first.  Similar sets have so many in common that the first few
    of the smaller set, about as many as it may lack, meet the first few of the larger one.  Texts that
    have only a common passage in common are therefore not paired, and no similar ones are missed.
    """
    named = texts.join(broadcast_if_small(apart.select(F.col("id").alias("doc_id")), max_rows=200_000), "doc_id", "left_semi")
    rows = saved(named.dropDuplicates(["doc_id"]).mapInArrow(_shingle_rows, "id long, shingle long"), "shingles")
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    rarest = Window.partitionBy("id").orderBy(F.coalesce("texts", F.lit(1)), "shingle")
    # what no other text has limits how similar a text can be to any of them
    numbered = (rows.join(common, "shingle", "left").withColumn("place", F.row_number().over(rarest))
                .withColumn("shared", F.count("texts").over(Window.partitionBy("id"))).join(apart.join(_parities(rows), "id"), "id")
                .where(100 * F.col("shared") >= similar_percent * F.col("size")))
    # a larger set contains most of the smaller one, and a smaller set at least its share of the larger one
    few = F.col("size") - F.ceil(F.col("size") * 2 * similar_percent / (100 + similar_percent)) + 1
    more = F.col("size") - F.ceil(F.col("size") * similar_percent / 100) + 1
    prefix = saved(numbered.where((F.col("place") <= more) & F.col("texts").isNotNull())
                   .select("shingle", "id", "size", "shared", "bits", "parities", "part", (F.col("place") <= few).alias("first")), "prefixes")

    # Texts of a shingle's largest part only meet those of other parts, so a large group does not meet itself.
    parts = prefix.groupBy("shingle", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("shingle").agg(F.max(F.struct("n", "part"))["part"].alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    meeting = prefix.join(largest.drop("parts"), "shingle").withColumn("outside", F.col("part") != F.col("largest"))
    other = meeting.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("size", "shared", "bits", "parities", "part", "outside")], F.col("id").alias("other"))
    most = F.least("shared", "other_shared")
    different = ((F.col("part") != F.col("other_part")) & (F.col("size") <= F.col("other_size"))
                 & (100 * most >= similar_percent * (F.col("size") + F.col("other_size") - most))
                 & (_bits_apart("parities", PARITY_WORDS) <= _most_apart(similar_percent)))
    return (meeting.where("first and outside").join(other, "shingle").where(different)
            .unionByName(meeting.where("first and not outside").join(other.where("other_outside"), "shingle").where(different)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The group of every row: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Texts are linked when they share at least `similar_percent` of all their 5-word shingles;
    a group is everything that links reach, named by its smallest id, which is kept.  Texts without words,
    or null, are linked with nothing.  Rows that repeat an id belong together.  Rows with a null
    id are linked with nothing and kept.  An empty table gives an empty result.
    """
    n_bands = bands_needed(similar_percent)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = saved(texts.mapInArrow(_sketcher(n_bands), "doc_id long, n_shingles long, set_id string, bands array<long>, bits array<long>"), "sketches")

    # Texts with equal sets are one group from the start; only the first of them goes on.
    sets = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("leader"), F.min_by("bands", "doc_id").alias("bands"),
        F.min_by("bits", "doc_id").alias("bits"), F.first("n_shingles").alias("size"))
    leaders = saved(sets, "leaders")
    entries = leaders.select(F.col("leader").alias("id"), "size", "bits", F.explode(table_keys(F.col("bands"), n_bands)).alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = saved(entries.join(shared, "key"), "met")

    # In every table the text that meets the most others stands for its bucket.
    known = met.groupBy("id").agg(F.sum("n").alias("popular"))
    bucket = Window.partitionBy("key")
    centre = F.max(F.struct("popular", -F.col("id"), "size", "bits")).over(bucket)
    stars = _pairs(met.join(known, "id").withColumn("centre", centre)
             .select("id", "size", "bits", (-F.col("centre")["col2"]).alias("other"), F.col("centre")["size"].alias("other_size"),
                           F.col("centre")["bits"].alias("other_bits")), similar_percent)
    links = _confirmed(stars, texts, similar_percent)
    groups = components(links)

    # Texts still apart in a bucket are compared where they share one of their rarest shingles.
    placed = (met.join(groups, "id", "left").select("key", "id", "size", "bits", F.coalesce("component", "id").alias("part")))
    split = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    apart = saved(placed.join(split, "key").groupBy("id").agg(*[F.first(c).alias(c) for c in ("size", "bits", "part")]), "apart")
    more = _confirmed(_pairs(_sharing_rare_shingles(apart, texts, similar_percent), similar_percent), texts, similar_percent)
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    member = leaders.select("set_id", "leader").join(groups, F.col("leader") == F.col("id"), "left").select(
        "set_id", F.coalesce("component", "leader").alias("component_id"))
    return (sketches.join(member, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _bits_apart(column: str, words: int) -> Column:
    """How many bits of a column differ from those of the other text."""
    return sum((F.bit_count(F.get(column, F.lit(i)).bitwiseXOR(F.get(f"other_{column}", F.lit(i)))) for i in range(words)), F.lit(0))


def _most_apart(similar_percent: int) -> Column:
    """How many shingles only one of two similar texts can have."""
    return F.floor((100 - similar_percent) * (F.col("size") + F.col("other_size")) / (100 + similar_percent))


def _pairs(met: DataFrame, similar_percent: int) -> DataFrame:
    """Distinct pairs whose sizes and sketch bits do not rule out that they are similar.

    Every element that only one set has changes one bit at most, which bounds small sets exactly.
    """
    most = F.least(F.lit(most_different_bits(similar_percent)), _most_apart(similar_percent))
    return (met.where(F.col("id") != F.col("other"))
            .where(100 * F.least("size", "other_size") >= similar_percent * F.greatest("size", "other_size"))
            .where(_bits_apart("bits", SKETCH_BITS // 64) <= most)
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One document of each group, with all its columns; rows that repeat its id stay with it."""
    dropped = near_duplicates(docs, id_col, text_col, similar_percent).where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def run_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))
