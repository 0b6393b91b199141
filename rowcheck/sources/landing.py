"""Landing Bronze in batches and exporting events as NDJSON.

Bronze conforms to one declared schema whatever produced a batch: the nine
event fields followed by the batch id and landing time. Batches are appended
unchanged; nothing is trimmed, parsed or deduplicated on the way in.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcheck.operators.faults import generate_events
from rowcheck.retail import BRONZE_SCHEMA, EVENT_FIELDS, EVENT_SCHEMA
from rowcheck.sources.tables import read_path, write_path


def conform(df: DataFrame, schema=BRONZE_SCHEMA) -> DataFrame:
    """Project and cast a batch to the declared Bronze schema (missing columns become NULL)."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def land_batch(batch: DataFrame, bronze_path: str, first: bool = False, fmt: str = "parquet") -> None:
    """Write one batch to Bronze: the first batch recreates it, later ones are appended."""
    write_path(conform(batch), bronze_path, mode="overwrite" if first else "append", fmt=fmt)


def land_batches(batches: DataFrame, bronze_path: str, fmt: str = "parquet") -> None:
    """Land a table of batches in landing order (``ingest_ts``, then ``batch_id``).

    The earliest batch replaces Bronze; all later batches are then appended.
    Appends never deduplicate, so appending the later batches in one write
    gives the same Bronze as appending them one by one, with one job instead
    of one per batch.
    """
    first = (
        batches.groupBy("batch_id")
        .agg(F.min("ingest_ts").alias("ingest_ts"))
        .orderBy("ingest_ts", "batch_id")
        .limit(1)
        .collect()
    )
    if not first:
        land_batch(batches.limit(0), bronze_path, first=True, fmt=fmt)
        return
    first_id = first[0]["batch_id"]
    is_first = F.col("batch_id").eqNullSafe(F.lit(first_id))
    land_batch(batches.filter(is_first), bronze_path, first=True, fmt=fmt)
    land_batch(batches.filter(~is_first), bronze_path, first=False, fmt=fmt)


def read_bronze(spark: SparkSession, bronze_path: str, fmt: str = "parquet") -> DataFrame:
    return read_path(spark, bronze_path, schema=BRONZE_SCHEMA, fmt=fmt)


def export_ndjson(events: DataFrame, path: str) -> None:
    """Write events as newline-delimited JSON, one object per event, replacing earlier output.

    NULL fields are left out as keys; NaN prices are written as the ``NaN`` token.
    """
    events.select(*EVENT_FIELDS).write.mode("overwrite").option("ignoreNullFields", True).json(path)


def read_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """Read NDJSON event files under the fixed event schema, without inference."""
    return spark.read.schema(EVENT_SCHEMA).json(path)


def init_bronze_with_generated(
    spark: SparkSession, catalog: DataFrame, bronze_path: str, n: int = 500, bad_rate: float = 0.15, seed=None
) -> None:
    """Recreate Bronze from one generated, labelled batch (tagged with a batch id and landing time).

    Without a ``seed`` each call draws a fresh one, so successive batches differ.
    """
    land_batch(_tagged_batch(spark, catalog, n, bad_rate, seed), bronze_path, first=True)


def append_generated_batch(
    spark: SparkSession, catalog: DataFrame, bronze_path: str, n: int = 500, bad_rate: float = 0.15, seed=None
) -> None:
    """Append one generated, labelled batch to Bronze, without deduplication."""
    land_batch(_tagged_batch(spark, catalog, n, bad_rate, seed), bronze_path, first=False)


def _tagged_batch(spark: SparkSession, catalog: DataFrame, n: int, bad_rate: float, seed) -> DataFrame:
    at = dt.datetime.now(dt.timezone.utc)
    seed = uuid.uuid4().hex if seed is None else seed
    batch = generate_events(spark, catalog, n, bad_rate, seed, at=at)
    return batch.withColumns(
        {
            "batch_id": F.lit(f"generated-{at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"),
            "ingest_ts": F.lit(at.isoformat()).cast("timestamp"),
        }
    )
