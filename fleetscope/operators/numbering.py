"""Row numbers over tables that no single task could sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.relational import broadcast_if_small
from fleetscope.sources.tables import materialize


def numbered_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], number: str = "number") -> DataFrame:
    """Rows numbered from 0 within each key in ``order``, however many rows a key has.

    Rows are sorted across tasks by range and saved, so a large key spans many tasks.  Each
    task's rows then only need the number of rows that earlier tasks hold of the same key.
    """
    columns = df.columns
    ordered = materialize(df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
                          .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    ordered = ordered.withColumn("_task", F.shiftright("_at", 33))
    held = ordered.groupBy(*keys, "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = held.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_task").alias("_held_by"),
                         (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return (ordered.join(broadcast_if_small(starts, max_rows=500_000), [F.col("_task") == F.col("_held_by"), *same])
            .select(*columns, (F.col("_at") + F.col("_shift")).alias(number)))
