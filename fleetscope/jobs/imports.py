"""Import the control files that people save by hand: requested user changes and exported definitions.

    python -m fleetscope.jobs.imports requests CSV_FOLDER OUTPUT_FOLDER
    python -m fleetscope.jobs.imports definitions DEFINITION_FOLDER OUTPUT_FOLDER --control CSV_FILE

Each run publishes a new version below the output folder: the table that the change plans read,
and last the `rejected` records or files with the reason, so that they can be corrected.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.session import ensure_utc
from fleetscope.sources.files import scan_checked_csv, scan_csv, scan_definitions
from fleetscope.sources.tables import materialize
from fleetscope.sources.versions import latest_version, next_version

REJECTED = "rejected"


def _publish(spark: SparkSession, output: str, table: str, accepted: DataFrame, rejected: DataFrame) -> str:
    version = next_version(spark, output)
    accepted.select(*schemas.TABLES[table].names).write.parquet(f"{version}/{table}.parquet")
    rejected.write.parquet(f"{version}/{REJECTED}")
    return version


def import_user_requests(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Publish the good records as the `user_requests` table; returns every record with its `problem`.

    A damaged record is set aside alone.  Its fields are null but for the request id.
    """
    ensure_utc(spark)
    records = materialize(scan_checked_csv(spark, path, schemas.USER_REQUESTS), "requests")
    _publish(spark, output, "user_requests", records.where("problem is null"),
             records.where("problem is not null").select("request_id", "problem", "record"))
    return records.drop("record")


def import_definitions(spark: SparkSession, folder: str, control: str, output: str) -> DataFrame:
    """Publish the usable definitions as the `templates` table; returns every file, damaged ones without a `kind`."""
    listed = scan_csv(spark, control, "json_name string, report_id string, source_instance_id string")
    files = materialize(scan_definitions(spark, folder, listed), "definitions")
    _publish(spark, output, "templates", files.where("kind is not null"),
             files.where("kind is null").select("source_instance_id", "json_name", F.lit("no JSON object").alias("problem"), "document"))
    return files


def latest_import(spark: SparkSession, output: str) -> str:
    """The folder of the newest complete import."""
    version = latest_version(spark, output, REJECTED)
    if version is None:
        raise FileNotFoundError(f"no complete import below {output}")
    return version


def main(argv: list[str] | None = None) -> None:
    from fleetscope.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("kind", choices=["requests", "definitions"])
    parser.add_argument("saved")
    parser.add_argument("output")
    parser.add_argument("--control", help="CSV table of json_name, report_id and source_instance_id")
    args = parser.parse_args(argv)
    if args.kind == "definitions" and not args.control:
        parser.error("definitions need --control")
    spark = build_session()
    if args.kind == "requests":
        import_user_requests(spark, args.saved, args.output)
    else:
        import_definitions(spark, args.saved, args.control, args.output)
    version = latest_import(spark, args.output)
    spark.read.parquet(f"{version}/{REJECTED}").groupBy("problem").count().show(truncate=False)
    print(version)


if __name__ == "__main__":
    main()
