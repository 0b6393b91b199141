"""Table access and publication.

Tables are Parquet folders by default; the format is a parameter so that a
lakehouse format can be used where its connector is installed. Writes go
through the DataFrame writer, never through SQL text built from names.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(table_path(data_dir, name))


def read_bronze_table(spark: SparkSession, table: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Bronze by catalog table name, or by storage path when ``table`` contains a path separator."""
    if "/" in table or ":" in table:
        return spark.read.format(fmt).load(table)
    return spark.table(table)


def read_path(spark: SparkSession, path: str, schema=None, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_path(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None, fmt: str = DEFAULT_FORMAT) -> None:
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def point_table(spark: SparkSession, name: str, path: str, schema) -> None:
    """Make the catalog table ``name`` show the Parquet files in ``path``.

    Only a table that already stands for files elsewhere is replaced; dropping it
    removes its catalog entry, never its files.
    """
    refuse_managed_table(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


def refuse_managed_table(spark: SparkSession, name: str) -> None:
    """Raise if ``name`` is a view or a table that owns its files."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name!r} exists and is not an external table; not replacing it")


def run_concurrently(tasks) -> list:
    """Run independent Spark actions from parallel threads, so their jobs share the cluster.

    Returns the results in order; the first failure is raised after all tasks ended.
    """
    tasks = list(tasks)
    if not tasks:
        return []
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


LISTING_TASKS_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in at most four tasks per core of the cluster, for reads that start inside.

    Spark otherwise starts a task for each folder, up to 10,000, and starting them takes far
    longer than the listing.
    """
    previous = spark.conf.get(LISTING_TASKS_KEY)
    list_in_few_tasks(spark)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS_KEY, previous)


def list_in_few_tasks(spark: SparkSession) -> None:
    """As :func:`few_listing_tasks`, from now on: a stream lists its input whenever it looks for new files."""
    tasks = min(int(spark.conf.get(LISTING_TASKS_KEY)), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(LISTING_TASKS_KEY, str(tasks))


LOCAL_SCRATCH_KEY = "rowcheck.scratch.dir"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for a job's working data: the session's checkpoint folder.

    This is ``spark.checkpoint.dir``, or the folder given to
    ``setCheckpointDir``. On a cluster it must name storage that all executors
    share; a cluster session without one is refused, because files written to
    each machine's own disk would be missing from later reads. Only a local
    session gets a private folder, remembered under ``rowcheck.scratch.dir`` so
    that every job of the session uses the same one.
    """
    context = spark.sparkContext
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or context.getConf().get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
        or spark.conf.get(LOCAL_SCRATCH_KEY, None)
    )
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="rowcheck-")
        spark.conf.set(LOCAL_SCRATCH_KEY, root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under :func:`scratch_root` for one run of one job."""
    return os.path.join(scratch_root(spark), "rowcheck", f"{label}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage (later actions read the stored rows instead of
    recomputing them, and a lost executor costs a re-read, not a
    recomputation) with a single computation, whereas an RDD checkpoint of
    an uncached plan computes it twice.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_numbers(df: DataFrame) -> tuple[str, DataFrame]:
    """The name of a new column and ``df`` with it: a number that no two rows share.

    The rows are stored with their numbers, because computing them again may number them differently.
    """
    taken, name = {c.lower() for c in df.columns}, "row_number"
    while name in taken:
        name += "_"
    return name, materialize(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def use_utc(spark: SparkSession) -> None:
    """Render and read zone-less timestamps in UTC, as all event data is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
