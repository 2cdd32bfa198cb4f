"""Export every member dataset as numbered pages, as the service delivers them.

    python -m fleetscope.jobs.member_export SNAPSHOT_FOLDER OUTPUT_FOLDER [--page-size N]

A page is one JSON document with its rows in order, in a folder per instance; `scan_row_export` reads
them back.  The list of pages is written last and completes the version.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.numbering import numbered_rows
from fleetscope.operators.relational import with_instance
from fleetscope.session import scratch_folder
from fleetscope.sources.snapshot import Snapshot
from fleetscope.sources.versions import latest_version, next_version

PAGE_SIZE = 10_000
PAGE_LIST = "pages"
PAGE_LIST_SCHEMA = "instance_id string, dataset_id string, page bigint, rows bigint, first_row_index bigint, last_row_index bigint"
ROW_COLUMNS = ["row_index", "email", "account_status", "exported_at"]


def member_pages(member_rows: DataFrame, usable: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per page: `instance_id`, `dataset_id`, `page` (from 0) and `rows`, in the order of `row_index`.

    Every page but a dataset's last is full.  A dataset of any size is numbered by many tasks,
    and only one page has to fit into memory.
    """
    dataset = ["instance_id", "dataset_id"]
    rows = with_instance(member_rows.select(*dataset, *ROW_COLUMNS), usable)
    numbered = numbered_rows(rows, dataset, ["row_index"])
    return (numbered.groupBy(*dataset, F.floor(F.col("number") / page_size).alias("page"))
            .agg(F.sort_array(F.collect_list(F.struct("number", *ROW_COLUMNS))).alias("rows")))


def export_member_pages(spark: SparkSession, snapshot: str, output: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Write all pages as a new version and return the list of pages for the receiver to check."""
    snap = Snapshot(spark, snapshot)
    version = next_version(spark, output)
    pages = member_pages(snap.member_rows, snap.usable_instances, page_size)
    values = F.transform("rows", lambda r: F.array(*[r[c].cast("string") for c in ROW_COLUMNS]))
    (pages.select("instance_id", "dataset_id", "page", F.size("rows").alias("row_count"), F.get("rows", F.lit(0))["row_index"].alias("first_row_index"),
                  F.element_at("rows", -1)["row_index"].alias("last_row_index"), values.alias("rows"))
     .hint("rebalance", "instance_id").write.partitionBy("instance_id").json(f"{version}/documents"))
    heads = "dataset_id string, page bigint, row_count bigint, first_row_index bigint, last_row_index bigint, instance_id string"
    (spark.read.schema(heads).option("mode", "FAILFAST").json(f"{version}/documents")
     .select("instance_id", "dataset_id", "page", F.col("row_count").alias("rows"), "first_row_index", "last_row_index")
     .write.parquet(f"{version}/{PAGE_LIST}"))
    return read_page_list(spark, output)


def read_page_list(spark: SparkSession, output: str) -> DataFrame:
    """The pages of the newest complete export."""
    version = latest_version(spark, output, PAGE_LIST)
    if version is None:
        raise FileNotFoundError(f"no complete export below {output}")
    return spark.read.schema(PAGE_LIST_SCHEMA).parquet(f"{version}/{PAGE_LIST}")


def run_export_member_pages(spark: SparkSession, root: str) -> DataFrame:
    """The export of a snapshot, written below the session's checkpoint folder."""
    return export_member_pages(spark, root, scratch_folder(spark, "member-pages"))


def main(argv: list[str] | None = None) -> None:
    from fleetscope.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("snapshot")
    parser.add_argument("output")
    parser.add_argument("--page-size", type=int, default=PAGE_SIZE)
    args = parser.parse_args(argv)
    pages = export_member_pages(build_session(), args.snapshot, args.output, args.page_size)
    pages.agg(F.count(F.lit(1)).alias("pages"), F.sum("rows").alias("rows")).show()


if __name__ == "__main__":
    main()


# --- the same list of pages in SQL, used to test the export ------------------------------

MEMBER_PAGES_SQL = """
WITH numbered AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.instance_id, m.dataset_id ORDER BY m.row_index) - 1 AS number
  FROM member_rows m JOIN instances i ON i.instance_id = m.instance_id AND i.fetch_ok)
SELECT instance_id, dataset_id, number // 10000 AS page, count(*) AS rows, min(row_index) AS first_row_index, max(row_index) AS last_row_index
FROM numbered GROUP BY ALL
"""
