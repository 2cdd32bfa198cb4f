"""Exact duplicates: one surviving row for each group of equal texts.

Texts are equal when nothing but ASCII white space tells them apart.  Rows are combined
in three steps, so that a text with a third of all rows never meets in one task: inside
each input partition, then by salt, then over the salts.  Every step groups by the
digest *and* the whole content, so a digest collision cannot merge two texts.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.tables import read, saved

SALTS = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"

# The winner of a group is found with one maximum over a number that a hash aggregate can
# update in place: code points first, then the smallest id (0 stands for a null id).
_ID_SPAN = Decimal(2 ** 65)
_ID_TOP = Decimal(2 ** 63)


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _rows(docs: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.char_length(text).alias("n_chars"),
                        F.regexp_replace(text, WHITE_SPACE, "").alias("content"))
            .withColumn("digest", digest(F.col("content"))))


def _groups(rows: DataFrame, salts: int) -> DataFrame:
    """One row per distinct content: `digest`, `content`, `best` and `group_size`."""
    best = (F.col("n_chars").cast("decimal(10,0)") * F.lit(_ID_SPAN)
            + F.coalesce(F.lit(_ID_TOP) - F.col("doc_id").cast("decimal(19,0)"), F.lit(0)))
    return (rows.select("digest", "content", best.cast("decimal(38,0)").alias("best"),
                        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
            .groupBy("digest", "content", "salt")
            .agg(F.max("best").alias("best"), F.count(F.lit(1)).alias("group_size"))
            .groupBy("digest", "content")
            .agg(F.max("best").alias("best"), F.sum("group_size").alias("group_size")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = SALTS, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The group of every row: `doc_id`, `keep_id`, `group_size`, `kept`, `digest`.

    The row with the most code points stays, then the smallest id.  A null text is empty,
    and empty texts form one group.  A null id loses against any id.  Rows that repeat
    with the same id are counted each, and all of them carry `kept` if their id stays.
    An empty table gives an empty result; other columns of `docs` are not read.
    """
    rows = _rows(docs, id_col, text_col, digest)
    groups = saved(_groups(rows, salts).drop("content"), "exact-groups")
    per_digest = groups.groupBy("digest").agg(
        F.max("best").alias("best"), F.max("group_size").alias("group_size"),
        F.count(F.lit(1)).alias("contents"))
    found = (rows.select("doc_id", "digest")
             .join(per_digest.where("contents = 1").drop("contents"), "digest"))
    collided = per_digest.where("contents > 1").select("digest")
    if not collided.isEmpty():
        unclear = rows.join(collided, "digest", "left_semi")
        found = found.unionByName(
            unclear.join(_groups(unclear, salts), ["digest", "content"])
            .select("digest", "doc_id", "best", "group_size"))
    place = F.col("best") % F.lit(_ID_SPAN)
    keep_id = F.when(place != 0, (F.lit(_ID_TOP) - place).cast("long"))
    return found.select("doc_id", keep_id.alias("keep_id"), "group_size",
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns; one row for each distinct text."""
    kept = (duplicate_groups(docs, id_col, text_col).where("kept")
            .select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_kept_digest")).distinct())
    text = F.regexp_replace(F.coalesce(docs[text_col], F.lit("")), WHITE_SPACE, "")
    rows = docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"])
                     & (sha256(text) == kept["_kept_digest"])).drop("_kept_id")
    return rows.dropDuplicates(["_kept_digest"]).drop("_kept_digest")


def run_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return duplicate_groups(read(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")
