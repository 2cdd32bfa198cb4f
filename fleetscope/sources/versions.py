"""Outputs that are replaced as a whole: each run writes a new version beside the earlier ones.

A version counts once its last table is complete, so a run that stops half-way changes
nothing for readers.  Old versions are left to the folder's retention policy.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _versions(spark: SparkSession, root: str, inside: str = "") -> list[int]:
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/version-*{inside}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(int(re.findall(r"/version-(\d+)(?=/|$)", status.getPath().toString())[-1]) for status in found)


def _folder(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/version-{number:08d}"


def next_version(spark: SparkSession, root: str) -> str:
    """A folder for the next version, after every earlier one, complete or not."""
    return _folder(root, max(_versions(spark, root), default=0) + 1)


def latest_version(spark: SparkSession, root: str, last_table: str) -> str | None:
    """The newest version whose `last_table` was written to its end, or None."""
    complete = _versions(spark, root, f"/{last_table}/_SUCCESS")
    return _folder(root, complete[-1]) if complete else None
