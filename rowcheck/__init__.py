"""rowcheck: a PySpark engine for checking the quality of retail event tables and streams.

Raw events land unchanged in Bronze, declarative row rules are evaluated in one
projection, rows are split into clean (Silver), violating and undecided outputs,
and the outcome is rolled up into daily health metrics, rankings and incident
digests. Everything is expressed with DataFrame and SQL expressions so that
Catalyst can prune, push down and partially aggregate the work.
"""

from rowcheck.operators.rules import Rule, evaluate, retail_rules
from rowcheck.retail import EVENT_FIELDS, EVENT_SCHEMA, REASON_CODES

__all__ = ["Rule", "evaluate", "retail_rules", "EVENT_FIELDS", "EVENT_SCHEMA", "REASON_CODES"]
