"""Turn saved JSON pages of all instances into the typed snapshot that the reports read.

    python -m fleetscope.jobs.ingest SAVED_FOLDER OUTPUT_FOLDER

Pages lie in ``SAVED_FOLDER/<table>/instance_id=<id>/``.  All tables are published together,
as a new version below the output folder.  Damaged pages are set aside with their text in the
version's ``damaged_pages`` table; their records are in no table.
"""

from __future__ import annotations

import argparse
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.operators.relational import observed
from fleetscope.session import ensure_utc
from fleetscope.sources.files import SNAPSHOT_ENVELOPES, scan_pages
from fleetscope.sources.snapshot import read_table
from fleetscope.sources.versions import latest_version, next_version

COMPLETENESS = "completeness"
COMPLETENESS_SCHEMA = "table_name string, instance_id string, column_name string, rows bigint, non_null bigint"


def ingest_table(spark: SparkSession, saved: str, version: str, table: str) -> int:
    """Write one table of a version from its pages, and its damaged pages if any; returns their number."""
    pages, seen = scan_pages(spark, saved, table), Observation()
    counted = pages.observe(seen, F.count_if("damaged").alias("damaged"))
    (counted.where(~F.col("damaged")).select("instance_id", F.inline("records"))
     .select(*schemas.TABLES[table].names).write.option("compression", "zstd").parquet(f"{version}/{table}.parquet"))
    damaged = observed(seen, "damaged")
    if damaged:
        (pages.where("damaged").select(F.lit(table).alias("table_name"), "instance_id", "file", "page")
         .write.mode("append").parquet(f"{version}/damaged_pages"))
    return damaged


def completeness(rows: DataFrame, table: str) -> DataFrame:
    """Per instance and column, the number of records and of values that are not null."""
    columns = rows.columns
    counts = rows.groupBy("instance_id").agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"_{c}") for c in columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"), F.col(f"_{c}").alias("non_null")) for c in columns])
    return counts.select(F.lit(table).alias("table_name"), "instance_id", F.inline(cells))


def ingest_snapshot(spark: SparkSession, saved: str, output: str, concurrent_jobs: int = 4) -> dict[str, int]:
    """Publish a new version of the snapshot; returns the number of damaged pages of each table.

    The completeness report is written last and makes the version visible to `latest_snapshot`.
    """
    ensure_utc(spark)
    version = next_version(spark, output)
    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        damaged = dict(zip(SNAPSHOT_ENVELOPES, pool.map(lambda table: ingest_table(spark, saved, version, table), SNAPSHOT_ENVELOPES)))
    parts = [completeness(read_table(spark, version, table), table) for table in SNAPSHOT_ENVELOPES]
    reduce(DataFrame.unionByName, parts).write.parquet(f"{version}/{COMPLETENESS}")
    return damaged


def latest_snapshot(spark: SparkSession, output: str) -> str:
    """The folder of the newest complete snapshot."""
    version = latest_version(spark, output, COMPLETENESS)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot below {output}")
    return version


def read_completeness(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(COMPLETENESS_SCHEMA).parquet(f"{latest_snapshot(spark, output)}/{COMPLETENESS}")


def main(argv: list[str] | None = None) -> None:
    from fleetscope.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("saved")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = build_session()
    for table, pages in ingest_snapshot(spark, args.saved, args.output).items():
        print(f"{table}: {pages} damaged pages set aside")
    print(latest_snapshot(spark, args.output))


if __name__ == "__main__":
    main()
