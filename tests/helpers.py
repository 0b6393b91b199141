"""Comparison helpers shared by the tests."""

import datetime as dt
import decimal
import math
import os
import uuid

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(data_dir, f)}'")
    return con


def cell(v):
    if v is None:
        return "<NULL>"
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def rows(records):
    return [tuple(cell(v) for v in r) for r in records]


def same_multiset(a, b) -> bool:
    return sorted(rows(a), key=repr) == sorted(rows(b), key=repr)


def most_tasks(spark, run) -> int:
    """The largest number of tasks in any stage of the jobs that ``run`` starts."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "counted")
    try:
        run()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return most_tasks_in_group(spark, group)


def most_tasks_in_group(spark, group: str) -> int:
    """The largest number of tasks in any stage of a job group's jobs; a stream's run id is its group."""
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return max(tracker.getStageInfo(s).numTasks for s in stages)
