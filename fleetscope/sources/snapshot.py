"""Typed access to one metadata snapshot of the whole fleet.

A snapshot folder holds one Parquet table per entity (``<root>/<entity>.parquet``, a
file or a folder of part files).  Every table is read with its declared schema, so
column pruning and predicate pushdown reach the scan and nothing is inferred.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Snapshot:
    """The entity tables of one snapshot, each a lazily read DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)

    @cached_property
    def usable_instances(self) -> DataFrame:
        """Instances whose snapshot fetch succeeded: the only ones any report reads."""
        return usable_instances(self.table("instances"))


def usable_instances(instances: DataFrame) -> DataFrame:
    """`instance_id`, `client`, `org_prefix`, publishing fields and roles of fetched instances."""
    return instances.where(F.col("fetch_ok")).select(
        "instance_id", "client", "org_prefix", "publish_page_id", "publish_card_id", "roles")
