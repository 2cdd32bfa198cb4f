"""Packing documents into training sequences of fixed length, tightest fit first.

Two copies of a text never share a sequence, and a source fills no more than a few places of
one.  Documents are dealt over shards of bounded size by a seeded hash, and every shard is
packed on its own, so no task grows with the corpus, a source or a group of copies.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tables import read, saved, word_count

CAPACITY = 4096
SHARD_ROWS = 4096
PLACES_PER_SOURCE = 4
PLACEMENTS = "doc_id long, first_word long, n_words long, sequence string, place int"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int,
             places_per_source: int = PLACES_PER_SOURCE) -> list[int]:
    """The bin of every item; larger items are placed first.

    Open bins stand in the order of the room they have left.  From the first one that is
    large enough, the search moves on to the next until a bin holds neither a copy of the
    item nor the full number of items from its source.  If none is left, a bin is opened.
    """
    repeated = [c for c, n in Counter(clusters).items() if n > 1]
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    source_shift = {s: i * places_per_source for i, s in enumerate(dict.fromkeys(sources))}
    full = (1 << places_per_source) - 1
    room: list[tuple[int, int]] = []
    cluster_bits, source_bits, bins = [], [], [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        copies, shift = cluster_bit.get(clusters[item], 0), source_shift[sources[item]]
        at = bisect_left(room, (sizes[item], -1))
        while at < len(room) and (cluster_bits[room[at][1]] & copies or source_bits[room[at][1]] >> shift & full == full):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(cluster_bits)
            cluster_bits.append(0)
            source_bits.append(0)
        cluster_bits[chosen] |= copies
        # a source's places fill from the lowest bit
        taken = source_bits[chosen] >> shift & full
        source_bits[chosen] |= (taken << 1 | 1) << shift
        insort(room, (left - sizes[item], chosen))
        bins[item] = chosen
    return bins


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS,
                   places_per_source: int = PLACES_PER_SOURCE, seed: int = 11) -> DataFrame:
    """Where every word of every document goes.

    Returns `doc_id`, `first_word` (from 0), `n_words`, `sequence` and `place` in it.  A document
    longer than a sequence fills whole ones with its first words, and what is left is packed
    like a short document.  Texts that differ only in ASCII white space or letter case are
    copies.  Null and empty texts have no words, and keep a row with null `sequence`.  A null
    source is a source of its own, equal rows are separate rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"), word_count(text).alias("size"),
        F.xxhash64(F.lower(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))).alias("cluster")), "pack-sizes")
    shards = max(1, -(-rows.count() // shard_rows))

    def pack(key: tuple, shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "size", "cluster"], na_position="last", ignore_index=True)
        whole, rest = shard["size"] // capacity, shard["size"] % capacity
        part = shard[rest > 0]
        bins = best_fit(rest[rest > 0].tolist(), part["source"].tolist(), part["cluster"].tolist(), capacity, places_per_source)
        tails = pd.DataFrame({"doc_id": part["doc_id"], "first_word": whole[rest > 0] * capacity, "n_words": rest[rest > 0],
                              "sequence": [f"{key[0]}-{b}" for b in bins]})
        tails["place"] = tails.groupby("sequence").cumcount()
        full = shard.loc[shard.index.repeat(whole)]
        nth = full.groupby(level=0).cumcount()
        heads = pd.DataFrame({"doc_id": full["doc_id"], "first_word": nth * capacity, "n_words": capacity,
                              "sequence": [f"{key[0]}-full-{row}-{n}" for row, n in zip(full.index, nth)], "place": 0})
        empty = shard[shard["size"] == 0]
        none = pd.DataFrame({"doc_id": empty["doc_id"], "first_word": 0, "n_words": 0, "sequence": None, "place": None})
        out = pd.concat([frame for frame in (tails, heads, none) if len(frame)])
        return out.astype({"doc_id": "Int64", "place": "Int32"})

    # Copies of one row differ in nothing, so a number within the partition deals them out too.
    spread = rows.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.monotonically_increasing_id()), F.lit(shards)))
    return spread.groupBy("shard").applyInPandas(pack, PLACEMENTS)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence of every document, or of each part of a long one."""
    return pack_documents(read(spark, folder, "documents"))
