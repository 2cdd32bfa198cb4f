"""Generic relational operators over DataFrames.

De-duplication uses a ``max``/``min`` over a struct that leads with the ordering
columns.  That aggregate has a partial (map-side) phase, so a key holding a large
share of the rows is reduced in every task before the shuffle instead of being sent
whole to one task, which a ``row_number`` window would do.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    others = [c for c in df.columns if c not in keys]
    record = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      F.struct(*others).alias("row"))
    chosen = (F.max if largest else F.min)(record).alias("_pick")
    return df.groupBy(*keys).agg(chosen).select(*keys, "_pick.row.*").select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` values per key (later record wins)."""
    return _pick(df, keys, order, largest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` values per key (first arrival wins)."""
    return _pick(df, keys, order, largest=False)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int | None,
                    position: str = "position") -> DataFrame:
    """Rows numbered 1.. per group in ``order``; only the first ``k`` when k is set.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle,
    so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = df.withColumn(position, F.row_number().over(w))
    return numbered if k is None else numbered.where(F.col(position) <= k)


def slice_rows(df: DataFrame, order: Sequence[Column], offset: int = 0,
               limit: int | None = None) -> DataFrame:
    """Rows ``offset`` .. ``offset + limit`` in a total order (a preview or one page)."""
    ordered = df.orderBy(*order).offset(offset)
    return ordered if limit is None else ordered.limit(limit)


def broadcast_if_small(df: DataFrame, max_rows: int = 10_000,
                       max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """``df`` hinted for broadcast only when it is measured to be small.

    The check reads at most ``max_rows + 1`` rows and sums their size as JSON text, so
    it stays cheap however large ``df`` turns out to be.  Above either bound no hint is
    given and the planner keeps a distributed (shuffle or cartesian) join.
    """
    sample = df.limit(max_rows + 1)
    size = sample.agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.length(F.to_json(F.struct(*df.columns)))).alias("bytes")).first()
    small = size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes
    return F.broadcast(df) if small else df


def join_evenly(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join for keys that have many rows on both sides, with its work dealt over the tasks.

    A key that makes more than one task's part of the joined rows gets that many shares: its left
    rows are dealt over the shares and its right rows go to each of them.  At most one key per
    task has several shares, so their list is small.  The joined rows are never shuffled.
    """
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work = (left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_left"))
            .join(right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_right")), list(keys))
            .select(*keys, (F.col("_left").cast("double") * F.col("_right")).alias("_work")))
    shares = (work.crossJoin(F.broadcast(work.agg(F.sum("_work").alias("_all"))))
              .select(*keys, F.ceil(F.col("_work") * parts / F.col("_all")).cast("int").alias("_shares"))
              .where(F.col("_shares") > 1))
    number = F.coalesce("_shares", F.lit(1))
    dealt = (left.join(F.broadcast(shares), list(keys), "left")
             .select(*left.columns, F.pmod(F.xxhash64(*left.columns), number).cast("int").alias("_share")))
    repeated = (right.join(F.broadcast(shares), list(keys), "left")
                .select(*right.columns, F.explode(F.sequence(F.lit(0), number - 1)).alias("_share")))
    by = [*keys, "_share"]
    return dealt.repartition(parts, *by).join(repeated.repartition(parts, *by), by).drop("_share")


def observed(seen: Observation, metric: str) -> int:
    """A number observed while a table was written.

    Spark may find out that a table is empty without running it; then there is nothing to
    read and the number is 0.
    """
    try:
        return seen.get[metric]
    except Py4JJavaError as error:
        if "java.lang.AssertionError" in str(error.java_exception):
            return 0
        raise


def with_instance(df: DataFrame, usable: DataFrame, *columns: str) -> DataFrame:
    """Keep rows of usable instances and add the requested instance columns.

    The instance table is a control table with one row per tenant, so the planner
    broadcasts it from its size statistics; nothing large is hinted.
    """
    return df.join(usable.select("instance_id", *columns), "instance_id")


def count_per_instance(df: DataFrame, usable: DataFrame, name: str,
                       condition: Column | None = None) -> DataFrame:
    """Rows per usable instance (optionally only rows meeting ``condition``), 0 when none."""
    rows = df if condition is None else df.where(condition)
    counts = rows.groupBy("instance_id").agg(F.count(F.lit(1)).alias(name))
    return (usable.select("instance_id").join(counts, "instance_id", "left")
            .select("instance_id", F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)))
