"""Tables that are replaced together, so that readers find all new ones or all old ones.

A release writes its tables into a folder of its own.  When all are complete, one small
file is added to the list of releases; readers take the tables that the newest entry names.
A release that fails adds no entry: what was published stays as it is, and the release can
be run again.  Files of earlier releases stay, so running readers are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datataller.sources.versions import read_if_present

RELEASES = "number long, name string, folder string, tables array<string>"
# Builds a table from those that the release has written so far.
Builder = Callable[[dict[str, DataFrame]], DataFrame]


def _newest(spark: SparkSession, root: str):
    releases = read_if_present(spark, f"{root}/releases", RELEASES)
    return None if releases is None else releases.orderBy(F.desc("number"), F.desc("folder")).first()


def publish(spark: SparkSession, root: str, tables: dict[str, Builder], name: str) -> None:
    """Writes all tables, in the order given, and then makes them the published ones."""
    newest = _newest(spark, root)
    folder, written = f"{root}/tables/{uuid.uuid4().hex}", {}
    for table, build in tables.items():
        build(written).write.parquet(f"{folder}/{table}")
        written[table] = spark.read.parquet(f"{folder}/{table}")
    entry = [((newest.number if newest else 0) + 1, name, folder, list(tables))]
    spark.createDataFrame(entry, RELEASES).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def published(spark: SparkSession, root: str) -> tuple[str | None, dict[str, DataFrame]]:
    """Name and tables of the newest release; no name and no tables before the first."""
    newest = _newest(spark, root)
    if newest is None:
        return None, {}
    return newest.name, {table: spark.read.parquet(f"{newest.folder}/{table}") for table in newest.tables}
