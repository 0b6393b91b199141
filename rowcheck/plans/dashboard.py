"""From raw events to a dashboard: one publication of all layers, and the statements that read it by table name."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from rowcheck.plans.common import bronze
from rowcheck.plans.publish import publish_gold
from rowcheck.plans.validation import store_validation
from rowcheck.sources.publications import publish_group
from rowcheck.sources.tables import new_work_dir, use_utc

# Daily health, reasons per day, worst stores, worst products, and planted faults against detected reasons.
STATEMENTS = (
    """SELECT row_number() OVER (ORDER BY business_date DESC NULLS LAST) AS position, *
       FROM gold_dq_daily_summary""",
    """SELECT row_number() OVER (ORDER BY business_date DESC NULLS LAST, violation_count DESC, violation_reasons) AS position, *
       FROM gold_dq_daily_by_rule""",
    """SELECT row_number() OVER (ORDER BY invalid_events DESC, store_id NULLS LAST) AS position, *
       FROM gold_dq_worst_stores ORDER BY position LIMIT 20""",
    """SELECT row_number() OVER (ORDER BY invalid_events DESC, sku NULLS LAST) AS position, *
       FROM gold_dq_worst_skus ORDER BY position LIMIT 20""",
    """SELECT row_number() OVER (ORDER BY count(*) DESC, injected_issue NULLS LAST, violation_reasons) AS position,
              injected_issue, violation_reasons, count(*) AS violation_count
       FROM dq_violations GROUP BY injected_issue, violation_reasons""",
)

DASHBOARD_COLUMNS = {
    "statement": "int", "position": "int", "business_date": "date", "total_events": "bigint", "valid_events": "bigint",
    "invalid_events": "bigint", "undecided_events": "bigint", "invalid_rate": "double", "violation_reasons": "string",
    "violation_count": "bigint", "store_id": "int", "sku": "string", "injected_issue": "string",
}


def publish_layers(events: DataFrame, root: str) -> None:
    """Land ``events`` as Bronze, validate them, build Gold and publish all these tables together under ``root``.

    The tables are ``bronze_events``, ``silver_events``, ``dq_violations``, ``dq_undecided`` and the four
    ``gold_dq_...`` tables. Each replaces its earlier contents completely, and
    a failure leaves all of them as they were. Events are evaluated once; Gold reads the stored verdicts.
    """
    spark, run_dir = events.sparkSession, os.path.join(root, uuid.uuid4().hex)
    landed = os.path.join(run_dir, "bronze_events")
    events.write.parquet(landed)
    _, tables, evaluated = store_validation(spark.read.schema(events.schema).parquet(landed), run_dir)
    gold = publish_gold(evaluated, os.path.join(run_dir, "gold"))
    stored = {name: (os.path.join(run_dir, "gold", name), table.schema) for name, table in gold.items()}
    publish_group(spark, root, {"bronze_events": (landed, events.schema), **tables, **stored})


def dashboard(spark: SparkSession) -> DataFrame:
    """The results of all dashboard statements over the tables as they stand, in one long table.

    ``position`` numbers the rows of each ``statement`` in its order; columns that a statement lacks are null.
    """
    results = []
    for number, statement in enumerate(STATEMENTS, 1):
        rows = spark.sql(statement)
        results.append(rows.selectExpr(
            *[
                f"CAST({number if name == 'statement' else name if name in rows.columns else 'NULL'} AS {kind}) AS {name}"
                for name, kind in DASHBOARD_COLUMNS.items()
            ]
        ))
    return reduce(DataFrame.union, results)


def bronze_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all layers from the raw events, then run the dashboard statements on the stored tables."""
    use_utc(spark)
    publish_layers(bronze(spark, data_dir), new_work_dir(spark, "dashboard"))
    return dashboard(spark)
