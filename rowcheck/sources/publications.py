"""Groups of tables that are published together.

A publication consists of tables whose files are complete. It becomes current by one
appended row in the log of publications, so a group is never half new: whoever opens the
group reads every table of one publication. One that fails before that row leaves
the tables before it as they were.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcheck.sources.tables import point_table, refuse_managed_table

LOG = "_publications"
LOG_SCHEMA = "published_at timestamp, publication string, tables map<string, string>, schemas map<string, string>"


def publish_group(spark: SparkSession, root: str, tables: dict[str, tuple[str, StructType]]) -> None:
    """Make the stored ``tables`` (name: path and columns) the current group under ``root``, then show them by name."""
    for name in tables:
        refuse_managed_table(spark, name)
    paths = {name: path for name, (path, _) in tables.items()}
    schemas = {name: schema.json() for name, (_, schema) in tables.items()}
    row = (dt.datetime.now(dt.timezone.utc), uuid.uuid4().hex, paths, schemas)
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, LOG))
    show_group(spark, root)


def current_group(spark: SparkSession, root: str) -> dict[str, tuple[str, StructType]]:
    """Path and columns of every table of the latest publication."""
    log = spark.read.schema(LOG_SCHEMA).parquet(os.path.join(root, LOG))
    last = log.orderBy(F.desc("published_at"), "publication").first()
    return {name: (path, StructType.fromJson(json.loads(last["schemas"][name]))) for name, path in last["tables"].items()}


def read_group(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the latest publication, whatever is published while they are read."""
    return {n: spark.read.schema(s).parquet(path).select(s.names) for n, (path, s) in current_group(spark, root).items()}


def show_group(spark: SparkSession, root: str) -> None:
    """Let the catalog tables of the group's names show the latest publication.

    Repeat this after a failure between publishing and showing. Sessions that share a
    catalog see the names change one after the other; :func:`read_group` does not.
    """
    for name, (path, schema) in current_group(spark, root).items():
        point_table(spark, name, path, schema)
