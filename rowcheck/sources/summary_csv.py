"""Exported summary CSV files: reading them and resolving their columns.

Exports are small CSV files written by hand or by :mod:`rowcheck.plans.digest`
with headers that vary from file to file (names, order and case differ). A
plain multi-file CSV read would apply the first file's header to every file,
so files are read as lines: each file's first line is its header, and every
data line is split on commas outside double quotes and resolved against its
own file's header. Header names match ignoring case; the reason column is the
first present of ``violation_reasons``, ``rule``, ``reason`` and the count
column the first present of ``violation_count``, ``count``, ``cnt``. A file
lacking either is rejected and contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcheck.sources.tables import materialize

# Header aliases, in order of preference.
REASON_ALIASES = ["violation_reasons", "rule", "reason"]
COUNT_ALIASES = ["violation_count", "count", "cnt"]
KPI_COLUMNS = ["total_events", "invalid_events", "invalid_rate"]

# A comma not inside a double-quoted field.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column) -> Column:
    """Split one CSV line into field texts, removing the quotes around quoted fields."""
    return F.transform(F.split(line, FIELD_SEPARATOR, -1), lambda x: F.regexp_replace(x, r'^"(.*)"$', "$1"))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV export files as (file_name, line_no, line) rows.

    A large file is read in blocks by several tasks. Lines are numbered within
    their block first; the lines of a file's earlier blocks are then added. An
    empty file has no lines.
    """
    block = ["file_name", "block"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", r"\r$", "").alias("line"),
    )
    # Stored, so that a line keeps its number.
    lines = materialize(lines, "export-lines")
    blocks = lines.groupBy(*block).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*block, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(blocks, block).select("file_name", (F.col("id") + F.col("shift")).cast("int").alias("line_no"), "line")


def _position(header: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, pos)


def resolve_headers(lines: DataFrame) -> DataFrame:
    """One row per file: the field position of each recognised column (NULL when absent)."""
    header = F.transform(split_fields(F.col("line")), lambda x: F.lower(F.trim(x)))
    files = lines.filter(F.col("line_no") == 1).select("file_name", header.alias("header"))
    return files.select(
        "file_name",
        "header",
        F.coalesce(*[_position(F.col("header"), a) for a in REASON_ALIASES]).alias("reason_pos"),
        F.coalesce(*[_position(F.col("header"), a) for a in COUNT_ALIASES]).alias("count_pos"),
        _position(F.col("header"), "business_date").alias("date_pos"),
        *[_position(F.col("header"), k).alias(f"{k}_pos") for k in KPI_COLUMNS],
    )


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files lacking a reason or a count column, with what is missing."""
    headers = resolve_headers(lines)
    missing = F.concat_ws(
        ", ",
        F.when(F.col("reason_pos").isNull(), F.lit("reason column (" + " / ".join(REASON_ALIASES) + ")")),
        F.when(F.col("count_pos").isNull(), F.lit("count column (" + " / ".join(COUNT_ALIASES) + ")")),
    )
    return headers.filter(F.col("reason_pos").isNull() | F.col("count_pos").isNull()).select(
        "file_name", missing.alias("missing_columns")
    )


def _field(fields: Column, pos_col: str) -> Column:
    return F.try_element_at(fields, F.col(pos_col))


def load_summary_rows(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines of accepted files, resolved against their own header.

    ``headers`` are those of ``lines`` (see :func:`resolve_headers`), for callers that have stored them.

    Returns file_name, line_no, business_date, reason, violation_count, the
    three KPIs as numbers, the KPI field texts as written, and which columns
    the file has (``has_date``, ``has_<kpi>``).
    """
    headers = resolve_headers(lines) if headers is None else headers
    headers = headers.filter(F.col("reason_pos").isNotNull() & F.col("count_pos").isNotNull())
    data = lines.filter((F.col("line_no") > 1) & (F.trim(F.col("line")) != F.lit(""))).select(
        "file_name", "line_no", split_fields(F.col("line")).alias("fields")
    )
    joined = data.join(headers.drop("header"), "file_name")
    number = lambda pos, kind: F.trim(_field(F.col("fields"), pos)).try_cast(kind)
    return joined.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        F.trim(_field(F.col("fields"), "date_pos")).try_cast("date").alias("business_date"),
        _field(F.col("fields"), "reason_pos").alias("reason"),
        number("count_pos", "bigint").alias("violation_count"),
        number("total_events_pos", "bigint").alias("total_events"),
        number("invalid_events_pos", "bigint").alias("invalid_events"),
        number("invalid_rate_pos", "double").alias("invalid_rate"),
        *[F.coalesce(_field(F.col("fields"), f"{k}_pos"), F.lit("")).alias(f"{k}_text") for k in KPI_COLUMNS],
        F.col("date_pos").isNotNull().alias("has_date"),
        *[F.col(f"{k}_pos").isNotNull().alias(f"has_{k}") for k in KPI_COLUMNS],
    )


def accepted_files(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row per accepted file with the columns it has."""
    headers = resolve_headers(lines) if headers is None else headers
    headers = headers.filter(F.col("reason_pos").isNotNull() & F.col("count_pos").isNotNull())
    return headers.select(
        "file_name",
        F.col("date_pos").isNotNull().alias("has_date"),
        *[F.col(f"{k}_pos").isNotNull().alias(f"has_{k}") for k in KPI_COLUMNS],
    )


SUMMARY_COLUMNS = [
    "file_name",
    "line_no",
    "business_date",
    "reason",
    "violation_count",
    "total_events",
    "invalid_events",
    "invalid_rate",
]
