"""Mixing sources to target weights with whole-number block quotas.

A mix has as many words as its input.  Sources share them by weight, but none gives more
than `max_repeats` times its own words.  The shares are cut into equal blocks, which
Sainte-Lague apportionment deals to the sources by highest quotient.  A source's blocks are
then split over its shards, and each shard takes its quota from a seeded order of its
documents.  Everything runs as built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.tables import read, saved, word_count

WEIGHTS = (5.0, 2.0, 1.0)
BLOCK_WORDS = 32
SHARD_ROWS = 256
MAX_REPEATS = 3
ONE_COPY = 2 ** 20   # shares of a copy are whole numbers, whose sums do not depend on their order
CARRY_ROWS = 2048    # documents in a part of a source's running share


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add `target` to a table of `source`, `source_size`.

    Weights repeat over the sources in code point order, null last.  Sources that reach
    their ceiling are those with the least ceiling per weight, so one ordered pass finds
    the level at which the others share the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    return (sizes.withColumn("weight", weight)
            .withColumn("ceiling", F.col("source_size") * float(max_repeats))
            .withColumn("ratio", F.col("ceiling") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0)))
                        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
            # the first source below its ceiling fixes the level for all that follow
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", F.col("source").isNull(), "source", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least("ceiling", F.coalesce(F.col("level") * F.col("weight"), F.col("ceiling"))))
            .select("source", "source_size", "target"))


def apportion(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add `blocks`, the Sainte-Lague seats of each source, to a table with `target`.

    Seats that any outcome includes are given in closed form; only the few that are in
    doubt, at most two for each source, are ranked by their quotient.
    """
    everything = Window.partitionBy()
    seats = F.round(F.col("votes") / block_words)
    share = F.when(F.col("votes") > 0, F.col("target") / F.col("votes")).otherwise(0.0)
    bounds = (targets.withColumn("votes", F.sum("target").over(everything))
              .withColumn("sources", F.count(F.lit(1)).over(everything))
              .withColumn("seats", seats)
              .withColumn("sure", F.floor(share * F.greatest(F.col("seats") - F.col("sources") / 2, F.lit(0.0)) + 0.5))
              .withColumn("sure", F.when(F.col("seats") > F.col("sources") / 2, F.col("sure")).otherwise(0))
              .withColumn("most", F.floor(share * (F.col("seats") + F.col("sources") / 2) + 0.5)))
    doubtful = (bounds.withColumn("left", F.col("seats") - F.sum("sure").over(everything))
                .where("most > sure")
                .select("source", "left", F.explode(F.sequence(F.col("sure"), F.col("most") - 1)).alias("seat"), "target")
                .withColumn("place", F.row_number().over(Window.orderBy(
                    (F.col("target") / (2 * F.col("seat") + 1)).desc(), F.col("source").asc_nulls_last())))
                .where("place <= left").groupBy("source").agg(F.count(F.lit(1)).alias("more")))
    won = doubtful.select(F.col("source").alias("_source"), "more")
    return (bounds.join(won, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select("source", "source_size", "target",
                    (F.col("sure") + F.coalesce("more", F.lit(0))).cast("long").alias("blocks")))


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.least(end, high) - F.greatest(start, low), F.lit(0))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, block_words: int = BLOCK_WORDS,
                shard_rows: int = SHARD_ROWS, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """What the mix takes of every row: `doc_id`, `source`, `size`, `source_size`, `target`, `taken`.

    `taken` counts words with repeats and never exceeds `max_repeats * size`.  Null and
    empty texts have size 0 and give nothing; a null source is a source of its own.  Equal
    rows are separate rows.  The same input and seed give the same mix.
    """
    rows = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                             word_count(F.col(text_col)).alias("size")), "mix-sizes")
    shards = max(1, -(-rows.count() // shard_rows))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)))
    cells = rows.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    sources = cells.groupBy("source").agg(F.sum("cell_size").alias("source_size"))
    quotas = apportion(source_targets(sources, weights, max_repeats), block_words)

    # A source's blocks follow its words over the shards.  What a shard has no room for goes to
    # later ones: the source has given all that is due, or all that fits since it last had.
    # Rounding the running share up leaves nothing over at the last shard.
    along = Window.partitionBy("source").orderBy("shard")
    due = F.ceil(F.col("blocks") * F.col("reached") / F.greatest("source_size", F.lit(1))) * block_words
    room = F.col("reached") * max_repeats
    quota = (cells.select(F.col("source").alias("_source"), "shard", "cell_size")
             .join(quotas, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
             .withColumn("reached", F.sum("cell_size").over(along))
             .withColumn("given", room + F.least(F.min(due - room).over(along), F.lit(0)))
             .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "cell_size", "source_size", "target",
                     (F.col("given") - F.coalesce(F.lag("given").over(along), F.lit(0))).alias("take")))

    # The documents of a shard and source lie on a ring in seeded order; the quota starts at
    # a seeded block and may go round up to `max_repeats` times.
    ring = (Window.partitionBy("shard", "source")
            .orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = F.greatest(F.ceil(F.col("cell_size") / block_words), F.lit(1))
    begin = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), blocks) * block_words
    end = F.col("end")
    taken = sum((_overlap(end - F.col("size") + lap * F.col("cell_size"), end + lap * F.col("cell_size"),
                          F.col("begin"), F.col("begin") + F.col("take")) for lap in range(max_repeats + 1)),
                F.lit(0))
    return (rows.withColumn("end", F.sum("size").over(ring))
            .join(quota, (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("begin", begin)
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def whole_copies(mix: DataFrame, seed: int = 7) -> DataFrame:
    """How often each `doc_id` and `source` of a mix is given as a whole: `copies`, where above 0.

    What rounding leaves over is carried along the source, from short to long documents.  A
    source so gets its number of copies to the nearest one below or above, and short
    documents make up for short ones, which keeps its words near the target too.
    """
    shares = saved(mix.groupBy("doc_id", "source").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
                   .where("taken > 0")
                   .select("doc_id", "source", "size", F.floor(F.log2("size")).alias("length"),
                           F.round(F.col("taken") * ONE_COPY / F.col("size")).cast("long").alias("share")), "mix-shares")
    parts = max(1, -(-shares.count() // CARRY_ROWS))
    shares = shares.withColumn("part", F.pmod(F.xxhash64(F.lit(seed + 3), "doc_id"), F.lit(parts)))

    # The running share of a source starts at a seeded fraction, so no document is favoured.
    earlier = Window.partitionBy("source").orderBy("length", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shares.groupBy("source", "length", "part").agg(F.sum("share").alias("part_share"))
              .select(F.col("source").alias("_source"), F.col("length").alias("_length"), F.col("part").alias("_part"),
                      (F.coalesce(F.sum("part_share").over(earlier), F.lit(0))
                       + F.pmod(F.xxhash64(F.lit(seed + 4), "source"), F.lit(ONE_COPY))).alias("start")))
    within = (Window.partitionBy("source", "length", "part").orderBy("size", F.xxhash64(F.lit(seed + 3), "doc_id"), "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = F.col("start") + F.col("upto")
    whole = lambda share: F.floor(share / ONE_COPY)
    return (shares.withColumn("upto", F.sum("share").over(within))
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("length") == F.col("_length"))
                  & (F.col("part") == F.col("_part")))
            .select("doc_id", "source", (whole(reached) - whole(reached - F.col("share"))).cast("int").alias("copies"))
            .where("copies > 0"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", seed: int = 7, **options) -> DataFrame:
    """The mixed rows themselves: each document as often as the mix takes it, in whole copies.

    Rows of a source that share an id, or have none, are given equally often.
    """
    copies = whole_copies(mix_sources(docs, id_col=id_col, source_col=source_col, seed=seed, **options), seed).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    return (docs.join(copies, F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source_col).eqNullSafe(F.col("_source")))
            .drop("_id", "_source")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copy", "_copies"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mix_sources(read(spark, folder, "documents"))
