"""DuckDB statements that state what the Bronze evaluation and the Gold jobs return.

They run over the input tables registered as views under their own names and
are used by the test-suite as independent statements of the expected results.
Timestamps are returned as zone-less UTC values.
"""

# Event-time layout and offset suffix accepted by the parser (RE2 syntax).
_TIME_LAYOUT = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
_OFFSET_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"


def evaluated_events_cte(
    as_of: str = "ingest_ts",
    late_days: int = 2,
    spike_threshold: int = 250,
    source: str = "pos_events",
    utc_column: str = "ingest_ts",
) -> str:
    """CTEs ``parsed``, ``flagged`` and ``evaluated`` over ``source`` (``utc_column`` made zone-less UTC)."""
    return f"""
parsed AS (
  SELECT * REPLACE (timezone('UTC', {utc_column}) AS {utc_column}),
    CASE WHEN regexp_full_match(event_time, '{_TIME_LAYOUT}')
         THEN timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(event_time, '{_OFFSET_SUFFIX}')
                                            THEN event_time ELSE event_time || 'Z' END AS TIMESTAMPTZ))
    END AS event_ts
  FROM {source}
),
flagged AS (
  SELECT *,
    (store_id IS NULL OR sku IS NULL OR event_ts IS NULL) AS rule_missing_required,
    price < 0 AS rule_negative_price,
    quantity >= {int(spike_threshold)} AS rule_quantity_spike,
    event_ts < {as_of} - INTERVAL {int(late_days)} DAY AS rule_late_event
  FROM parsed
),
evaluated AS (
  SELECT *,
    NOT (rule_missing_required OR rule_negative_price OR rule_quantity_spike OR rule_late_event) AS is_valid,
    concat_ws(', ',
      CASE WHEN rule_missing_required THEN 'MISSING_REQUIRED_FIELDS' END,
      CASE WHEN rule_negative_price THEN 'NEGATIVE_PRICE' END,
      CASE WHEN rule_quantity_spike THEN 'QUANTITY_SPIKE' END,
      CASE WHEN rule_late_event THEN 'LATE_EVENT_TIME' END) AS violation_reasons,
    CASE WHEN NOT (rule_missing_required OR rule_negative_price OR rule_quantity_spike OR rule_late_event) THEN 'valid'
         WHEN (rule_missing_required OR rule_negative_price OR rule_quantity_spike OR rule_late_event) THEN 'invalid'
         ELSE 'undecided' END AS dq_status,
    CAST(event_ts AS DATE) AS business_date
  FROM flagged
)"""


_EVAL = evaluated_events_cte()

EVALUATE_EVENTS_SQL = f"""WITH {_EVAL}
SELECT * EXCLUDE (business_date) FROM evaluated"""

PARSE_EVENT_TIME_SQL = f"""WITH {_EVAL}
SELECT event_time, any_value(event_ts) AS event_ts, CAST(count(*) AS BIGINT) AS rows
FROM parsed WHERE event_time IS NOT NULL GROUP BY event_time"""

RUN_COUNTS_SQL = "WITH " + evaluated_events_cte(as_of="TIMESTAMP '2025-05-01 00:00:00'") + """
SELECT CAST(count(*) AS BIGINT) AS total_events,
       CAST(count_if(dq_status = 'valid') AS BIGINT) AS silver_count,
       CAST(count_if(dq_status = 'invalid') AS BIGINT) AS violation_count,
       CAST(count_if(dq_status = 'undecided') AS BIGINT) AS undecided_count
FROM evaluated"""

RULE_FLAG_COUNTS_SQL = f"""WITH {_EVAL},
long AS (
  SELECT 'MISSING_REQUIRED_FIELDS' AS rule_code, rule_missing_required AS flag FROM evaluated
  UNION ALL SELECT 'NEGATIVE_PRICE', rule_negative_price FROM evaluated
  UNION ALL SELECT 'QUANTITY_SPIKE', rule_quantity_spike FROM evaluated
  UNION ALL SELECT 'LATE_EVENT_TIME', rule_late_event FROM evaluated
)
SELECT rule_code, CAST(count_if(flag) AS BIGINT) AS failed, CAST(count_if(NOT flag) AS BIGINT) AS passed,
       CAST(count_if(flag IS NULL) AS BIGINT) AS unknown
FROM long GROUP BY rule_code"""

GOLD_DAILY_SUMMARY_SQL = f"""WITH {_EVAL}
SELECT business_date,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count_if(dq_status = 'valid') AS BIGINT) AS valid_events,
       CAST(count_if(dq_status = 'invalid') AS BIGINT) AS invalid_events,
       CAST(count_if(dq_status = 'undecided') AS BIGINT) AS undecided_events,
       count_if(dq_status = 'invalid') * 100.0 / count(*) AS invalid_rate
FROM evaluated GROUP BY business_date"""

GOLD_DAILY_BY_RULE_SQL = f"""WITH {_EVAL}
SELECT business_date, violation_reasons, CAST(count(*) AS BIGINT) AS violation_count
FROM evaluated WHERE dq_status = 'invalid' GROUP BY business_date, violation_reasons"""

GOLD_WORST_STORES_SQL = f"""WITH {_EVAL}
SELECT store_id, CAST(count(*) AS BIGINT) AS invalid_events
FROM evaluated WHERE dq_status = 'invalid' GROUP BY store_id"""

GOLD_WORST_SKUS_SQL = f"""WITH {_EVAL}
SELECT sku, CAST(count(*) AS BIGINT) AS invalid_events
FROM evaluated WHERE dq_status = 'invalid' GROUP BY sku"""

INJECTED_VS_DETECTED_SQL = f"""WITH {_EVAL}
SELECT injected_issue, violation_reasons, CAST(count(*) AS BIGINT) AS cnt
FROM evaluated WHERE dq_status = 'invalid' GROUP BY injected_issue, violation_reasons
ORDER BY cnt DESC, injected_issue ASC NULLS LAST, violation_reasons ASC"""

REASON_TOTALS_SQL = f"""WITH {_EVAL}
SELECT violation_reasons, CAST(count(*) AS BIGINT) AS total
FROM evaluated WHERE dq_status = 'invalid' GROUP BY violation_reasons
ORDER BY total DESC, violation_reasons ASC"""

REPORT_DAILY_SUMMARY_SQL = f"""SELECT * FROM ({GOLD_DAILY_SUMMARY_SQL}) ORDER BY business_date DESC NULLS LAST"""

REPORT_DAILY_BY_RULE_SQL = f"""SELECT * FROM ({GOLD_DAILY_BY_RULE_SQL})
ORDER BY business_date DESC NULLS LAST, violation_count DESC, violation_reasons ASC"""

TOP_STORES_SQL = f"""SELECT * FROM ({GOLD_WORST_STORES_SQL})
ORDER BY invalid_events DESC, store_id ASC NULLS LAST LIMIT 20"""

TOP_SKUS_SQL = f"""SELECT * FROM ({GOLD_WORST_SKUS_SQL})
ORDER BY invalid_events DESC, sku ASC NULLS LAST LIMIT 20"""

DAILY_REASON_CODE_COUNTS_SQL = f"""WITH {_EVAL},
inv AS (SELECT * FROM evaluated WHERE dq_status = 'invalid'),
long AS (
  SELECT business_date, 'MISSING_REQUIRED_FIELDS' AS rule_code FROM inv WHERE rule_missing_required
  UNION ALL SELECT business_date, 'NEGATIVE_PRICE' FROM inv WHERE rule_negative_price
  UNION ALL SELECT business_date, 'QUANTITY_SPIKE' FROM inv WHERE rule_quantity_spike
  UNION ALL SELECT business_date, 'LATE_EVENT_TIME' FROM inv WHERE rule_late_event
)
SELECT business_date, rule_code, CAST(count(*) AS BIGINT) AS failed_events FROM long GROUP BY ALL"""


def _quality_by_sql(keys: str) -> str:
    return f"""WITH {_EVAL}
SELECT {keys},
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count_if(dq_status = 'invalid') AS BIGINT) AS invalid_events,
       CAST(count_if(dq_status = 'undecided') AS BIGINT) AS undecided_events,
       count_if(dq_status = 'invalid') * 100.0 / count(*) AS invalid_rate
FROM evaluated GROUP BY {keys}"""


STORE_DAILY_QUALITY_SQL = _quality_by_sql("store_id, business_date")
SKU_DAILY_QUALITY_SQL = _quality_by_sql("sku, business_date")
CHANNEL_PAYMENT_QUALITY_SQL = _quality_by_sql("channel, payment_type")

BATCH_QUALITY_AUDIT_SQL = f"""WITH {_EVAL}
SELECT batch_id, min(ingest_ts) AS ingest_ts,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count_if(dq_status = 'valid') AS BIGINT) AS valid_events,
       CAST(count_if(dq_status = 'invalid') AS BIGINT) AS invalid_events,
       CAST(count_if(dq_status = 'undecided') AS BIGINT) AS undecided_events,
       CAST(count_if(injected_issue IS NOT NULL) AS BIGINT) AS labelled_faults,
       bool_and(id IS NULL) AS from_feed
FROM evaluated GROUP BY batch_id"""

INGEST_HOURLY_QUALITY_SQL = f"""WITH {_EVAL}
SELECT date_trunc('hour', ingest_ts) AS arrival_hour,
       CAST(count(*) AS BIGINT) AS landed,
       CAST(count_if(dq_status = 'invalid') AS BIGINT) AS invalid_events,
       CAST(count_if(dq_status = 'undecided') AS BIGINT) AS undecided_events,
       CAST(count_if(rule_late_event) AS BIGINT) AS late_events,
       CAST(count_if(rule_missing_required) AS BIGINT) AS missing_required,
       count_if(dq_status = 'invalid') * 100.0 / count(*) AS invalid_rate
FROM evaluated GROUP BY 1"""

LATE_EVENTS_BY_ARRIVAL_DAY_SQL = f"""WITH {_EVAL}
SELECT CAST(ingest_ts AS DATE) AS arrival_date,
       CAST(count(*) AS BIGINT) AS arrived,
       CAST(count_if(rule_late_event) AS BIGINT) AS late,
       CAST(count_if(event_ts IS NULL) AS BIGINT) AS unparsable,
       min(CASE WHEN rule_late_event THEN business_date END) AS earliest_business_date,
       CAST(count(DISTINCT CASE WHEN rule_late_event THEN business_date END) AS BIGINT) AS late_dates
FROM evaluated GROUP BY 1"""

BATCH_TOUCHED_DATES_SQL = f"""WITH {_EVAL}
SELECT batch_id, business_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(date_diff('day', business_date, CAST(min(ingest_ts) AS DATE)) AS INTEGER) AS days_before_arrival
FROM evaluated GROUP BY batch_id, business_date"""

DIGEST_SEVEN_DAY_TREND_SQL = f"""WITH s AS ({GOLD_DAILY_SUMMARY_SQL})
SELECT a.business_date, CAST(sum(b.total_events) AS BIGINT) AS total_7d,
       CAST(sum(b.invalid_events) AS BIGINT) AS invalid_7d,
       sum(b.invalid_events) * 100.0 / sum(b.total_events) AS invalid_rate_7d,
       CAST(count(*) AS INTEGER) AS days_present
FROM s a JOIN s b ON b.business_date BETWEEN a.business_date - INTERVAL 6 DAY AND a.business_date
WHERE a.business_date IS NOT NULL GROUP BY a.business_date"""

THRESHOLD_BREACHES_SQL = f"""SELECT business_date, total_events, invalid_events, invalid_rate, 5.0::DOUBLE AS threshold_pct
FROM ({GOLD_DAILY_SUMMARY_SQL}) WHERE business_date IS NOT NULL AND invalid_rate > 5.0"""


def _period_sql(period: str, trunc: str, prev: str) -> str:
    return f"""WITH {_EVAL},
p AS (
  SELECT {trunc} AS {period}, CAST(count(*) AS BIGINT) AS total_events,
         CAST(count_if(dq_status = 'invalid') AS BIGINT) AS invalid_events,
         count_if(dq_status = 'invalid') * 100.0 / count(*) AS invalid_rate
  FROM evaluated WHERE business_date IS NOT NULL GROUP BY 1
)
SELECT a.{period}, a.total_events, a.invalid_events, a.invalid_rate, b.invalid_rate AS prev_invalid_rate,
       a.invalid_rate - b.invalid_rate AS change_pts
FROM p a LEFT JOIN p b ON b.{period} = CAST({prev} AS DATE)"""


WEEK_OVER_WEEK_QUALITY_SQL = _period_sql(
    "week_start", "CAST(date_trunc('week', business_date) AS DATE)", "a.week_start - INTERVAL 7 DAY"
)
MONTH_OVER_MONTH_QUALITY_SQL = _period_sql(
    "month_start", "CAST(date_trunc('month', business_date) AS DATE)", "a.month_start - INTERVAL 1 MONTH"
)

STORE_ANOMALY_THRESHOLDS_SQL = f"""WITH d AS ({STORE_DAILY_QUALITY_SQL}),
s AS (SELECT * FROM d WHERE store_id IS NOT NULL AND business_date IS NOT NULL),
b AS (
  SELECT a.store_id, a.business_date, a.invalid_rate,
         count(o.business_date) AS base_days, 
         CASE WHEN min(o.invalid_rate) = max(o.invalid_rate) THEN min(o.invalid_rate) ELSE avg(o.invalid_rate) END AS m,
         stddev_samp(o.invalid_rate) AS sd
  FROM s a LEFT JOIN s o ON o.store_id = a.store_id
    AND o.business_date BETWEEN a.business_date - INTERVAL 7 DAY AND a.business_date - INTERVAL 1 DAY
  GROUP BY a.store_id, a.business_date, a.invalid_rate
)
SELECT store_id, business_date, invalid_rate, CAST(base_days AS BIGINT) AS base_days,
       CASE WHEN base_days >= 2 THEN m END AS base_mean,
       CASE WHEN base_days >= 2 THEN sd END AS base_stddev,
       coalesce(base_days >= 2 AND invalid_rate > m + 3 * sd, false) AS is_anomaly
FROM b"""

RULES_ON_LINEITEM_SQL = """WITH f AS (
  SELECT (l_orderkey IS NULL OR l_partkey IS NULL OR l_shipdate IS NULL) AS m,
         l_extendedprice < 0 AS n, l_quantity >= 50 AS q,
         l_shipdate < TIMESTAMP '1995-06-17 00:00:00' - INTERVAL 2 DAY AS l
  FROM lineitem
)
SELECT CASE WHEN NOT (m OR n OR q OR l) THEN 'valid' WHEN (m OR n OR q OR l) THEN 'invalid' ELSE 'undecided' END AS dq_status,
       concat_ws(', ', CASE WHEN m THEN 'MISSING_REQUIRED_FIELDS' END, CASE WHEN n THEN 'NEGATIVE_PRICE' END,
                 CASE WHEN q THEN 'QUANTITY_SPIKE' END, CASE WHEN l THEN 'LATE_EVENT_TIME' END) AS violation_reasons,
       CAST(count(*) AS BIGINT) AS rows
FROM f GROUP BY ALL"""

GOLD_REFRESH_INCREMENTAL_SQL = GOLD_DAILY_SUMMARY_SQL
STREAM_GOLD_DAILY_SUMMARY_SQL = GOLD_DAILY_SUMMARY_SQL
STREAM_WORST_STORES_SQL = GOLD_WORST_STORES_SQL

BRONZE_BATCH_LANDING_SQL = """SELECT event_time, store_id, sku, price, quantity, channel, payment_type, txn_id,
       injected_issue, batch_id, timezone('UTC', ingest_ts) AS ingest_ts
FROM pos_events"""

NDJSON_EXPORT_SQL = """SELECT event_time, store_id, sku, price, quantity, channel, payment_type, txn_id, injected_issue
FROM pos_events"""

GOLD_PUBLISH_SQL = f"""WITH {_EVAL}
SELECT 'gold_dq_daily_summary' AS table_name, CAST(count(DISTINCT coalesce(CAST(business_date AS VARCHAR), '~')) AS BIGINT) AS row_count,
       CAST(count(*) AS BIGINT) AS event_count FROM evaluated
UNION ALL
SELECT 'gold_dq_daily_by_rule', CAST(count(DISTINCT (coalesce(CAST(business_date AS VARCHAR), '~'), violation_reasons)) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM evaluated WHERE dq_status = 'invalid'
UNION ALL
SELECT 'gold_dq_worst_stores', CAST(count(DISTINCT coalesce(CAST(store_id AS VARCHAR), '~')) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM evaluated WHERE dq_status = 'invalid'
UNION ALL
SELECT 'gold_dq_worst_skus', CAST(count(DISTINCT CASE WHEN sku IS NULL THEN '~null' ELSE 'v' || sku END) AS BIGINT),
       CAST(count(*) AS BIGINT) FROM evaluated WHERE dq_status = 'invalid'"""

SUMMARY_EXPORT_SQL = f"""WITH r AS ({GOLD_DAILY_BY_RULE_SQL}), s AS ({GOLD_DAILY_SUMMARY_SQL})
SELECT r.business_date, r.violation_reasons, r.violation_count, s.total_events, s.invalid_events, s.invalid_rate
FROM r JOIN s ON r.business_date = s.business_date"""

FAULT_DETECTION_SCORECARD_SQL = f"""WITH {_EVAL},
long AS (
  SELECT 'MISSING_REQUIRED_FIELDS' AS rule_code, coalesce(injected_issue IN ('MISSING_STORE_ID', 'NULL_SKU'), false) AS lab,
         coalesce(rule_missing_required, false) AS flag FROM evaluated
  UNION ALL SELECT 'NEGATIVE_PRICE', coalesce(injected_issue = 'NEGATIVE_PRICE', false), coalesce(rule_negative_price, false) FROM evaluated
  UNION ALL SELECT 'QUANTITY_SPIKE', coalesce(injected_issue = 'QUANTITY_SPIKE', false), coalesce(rule_quantity_spike, false) FROM evaluated
  UNION ALL SELECT 'LATE_EVENT_TIME', coalesce(injected_issue = 'LATE_EVENT_TIME', false), coalesce(rule_late_event, false) FROM evaluated
),
c AS (
  SELECT rule_code, CAST(count_if(lab) AS BIGINT) AS labelled, CAST(count_if(flag) AS BIGINT) AS flagged,
         CAST(count_if(lab AND flag) AS BIGINT) AS caught
  FROM long GROUP BY rule_code
)
SELECT rule_code, labelled, flagged, caught,
       CASE WHEN flagged > 0 THEN caught / flagged END AS precision,
       CASE WHEN labelled > 0 THEN caught / labelled END AS recall
FROM c"""

THRESHOLD_SWEEP_SQL = f"""WITH {_EVAL},
grid AS (
  SELECT 'QUANTITY_SPIKE' AS rule_code, CAST(t AS INTEGER) AS setting FROM range(50, 1201, 50) g(t)
  UNION ALL SELECT 'LATE_EVENT_TIME', CAST(d AS INTEGER) FROM range(1, 11) g(d)
),
c AS (
  SELECT g.rule_code, g.setting,
    CAST(count_if(CASE WHEN g.rule_code = 'QUANTITY_SPIKE' THEN e.quantity >= g.setting
                       ELSE e.event_ts < e.ingest_ts - g.setting * INTERVAL 1 DAY END) AS BIGINT) AS flagged,
    CAST(count_if(e.injected_issue = g.rule_code) AS BIGINT) AS labelled,
    CAST(count_if(e.injected_issue = g.rule_code AND CASE WHEN g.rule_code = 'QUANTITY_SPIKE' THEN e.quantity >= g.setting
                       ELSE e.event_ts < e.ingest_ts - g.setting * INTERVAL 1 DAY END) AS BIGINT) AS caught
  FROM grid g, evaluated e GROUP BY g.rule_code, g.setting
)
SELECT rule_code, setting, flagged, labelled, caught, CASE WHEN labelled > 0 THEN caught / labelled END AS recall FROM c"""

_BLANK = r"^[\s\x0B\x{1C}-\x{1F}\x{85}\p{Z}]*$"


def _profile_branch(column: str, text: bool, floating: bool) -> str:
    blanks = f"coalesce(count_if(regexp_matches({column}, '{_BLANK}')), 0)" if text else "0"
    nans = f"count_if(isnan({column}))" if floating else "0"
    return f"""SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS arrival_date, '{column}' AS column_name,
       CAST(count(*) AS BIGINT) AS rows, CAST(count_if({column} IS NULL) AS BIGINT) AS nulls,
       CAST({blanks} AS BIGINT) AS blanks, CAST({nans} AS BIGINT) AS nan_values
FROM pos_events GROUP BY 1"""


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_branch(c, c in {"event_time", "sku", "channel", "payment_type", "txn_id", "injected_issue"}, c == "price")
    for c in ["event_time", "store_id", "sku", "price", "quantity", "channel", "payment_type", "txn_id", "injected_issue"]
)

REPEATED_ROWS_REPORT_SQL = """WITH g AS (
  SELECT batch_id, count(*) AS copies FROM pos_events
  GROUP BY event_time, store_id, sku, price, quantity, channel, payment_type, txn_id, injected_issue, id, batch_id,
           ingest_ts
), b AS (
  SELECT batch_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
         CAST(count_if(copies > 1) AS BIGINT) AS groups
  FROM g GROUP BY batch_id
)
SELECT * FROM b WHERE repeated_rows > 0"""

UNLISTED_SKU_REPORT_SQL = r"""WITH u AS (
  SELECT sku, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT store_id) AS BIGINT) AS stores,
         timezone('UTC', min(ingest_ts)) AS first_ingest_ts
  FROM pos_events WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM sku_catalog) GROUP BY sku
)
SELECT u.*, upper(regexp_replace(sku, '^[\s\x0B\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x0B\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'))
       IN (SELECT sku FROM sku_catalog) AS listed_after_trim_upper
FROM u"""


# Exported summary files: fields split on commas outside double quotes, header matched ignoring case.
_SUMMARY_CTE = r"""
split_lines AS (
  SELECT file_name, line_no, line,
         list_transform(regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1),
                        lambda f: regexp_replace(f, '^"(.*)"$', '\1')) AS fields
  FROM summary_files
),
headers AS (
  SELECT file_name, list_transform(fields, lambda x: lower(trim(x))) AS h FROM split_lines WHERE line_no = 1
),
positions AS (
  SELECT file_name,
         coalesce(list_position(h, 'violation_reasons'), list_position(h, 'rule'), list_position(h, 'reason')) AS reason_pos,
         coalesce(list_position(h, 'violation_count'), list_position(h, 'count'), list_position(h, 'cnt')) AS count_pos,
         list_position(h, 'business_date') AS date_pos,
         list_position(h, 'total_events') AS total_pos,
         list_position(h, 'invalid_events') AS invalid_pos,
         list_position(h, 'invalid_rate') AS rate_pos
  FROM headers
),
accepted AS (SELECT * FROM positions WHERE reason_pos IS NOT NULL AND count_pos IS NOT NULL),
loaded AS (
  SELECT s.file_name, CAST(s.line_no AS INTEGER) AS line_no,
         TRY_CAST(trim(s.fields[a.date_pos]) AS DATE) AS business_date,
         s.fields[a.reason_pos] AS reason,
         TRY_CAST(trim(s.fields[a.count_pos]) AS BIGINT) AS violation_count,
         TRY_CAST(trim(s.fields[a.total_pos]) AS BIGINT) AS total_events,
         TRY_CAST(trim(s.fields[a.invalid_pos]) AS BIGINT) AS invalid_events,
         TRY_CAST(trim(s.fields[a.rate_pos]) AS DOUBLE) AS invalid_rate,
         coalesce(s.fields[a.total_pos], '') AS total_text,
         coalesce(s.fields[a.invalid_pos], '') AS invalid_text,
         coalesce(s.fields[a.rate_pos], '') AS rate_text,
         a.date_pos IS NOT NULL AS has_date, a.total_pos IS NOT NULL AS has_total,
         a.invalid_pos IS NOT NULL AS has_invalid, a.rate_pos IS NOT NULL AS has_rate
  FROM split_lines s JOIN accepted a USING (file_name)
  WHERE s.line_no > 1 AND trim(s.line) <> ''
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY file_name ORDER BY violation_count DESC, line_no) AS INTEGER) AS rank
  FROM loaded WHERE violation_count IS NOT NULL
),
top_rows AS (SELECT * FROM ranked WHERE rank <= 10),
firsts AS (SELECT * FROM loaded QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1)"""

SUMMARY_CSV_LOAD_SQL = f"""WITH {_SUMMARY_CTE}
SELECT file_name, line_no, business_date, reason, violation_count, total_events, invalid_events, invalid_rate
FROM loaded"""

SUMMARY_CSV_REJECTS_SQL = f"""WITH {_SUMMARY_CTE}
SELECT file_name,
       concat_ws(', ',
         CASE WHEN reason_pos IS NULL THEN 'reason column (violation_reasons / rule / reason)' END,
         CASE WHEN count_pos IS NULL THEN 'count column (violation_count / count / cnt)' END) AS missing_columns
FROM positions WHERE reason_pos IS NULL OR count_pos IS NULL"""

TOP_REASONS_SQL = f"""WITH {_SUMMARY_CTE}
SELECT file_name, rank, business_date, reason, violation_count FROM top_rows"""

KPI_SNAPSHOT_SQL = f"""WITH {_SUMMARY_CTE}
SELECT a.file_name,
       CASE WHEN a.total_pos IS NOT NULL THEN f.total_events END AS total_events,
       CASE WHEN a.invalid_pos IS NOT NULL THEN f.invalid_events END AS invalid_events,
       CASE WHEN a.rate_pos IS NOT NULL THEN f.invalid_rate END AS invalid_rate,
       (a.total_pos IS NOT NULL OR a.invalid_pos IS NOT NULL OR a.rate_pos IS NOT NULL) AS has_kpi
FROM accepted a LEFT JOIN firsts f USING (file_name)"""

SUMMARY_BUSINESS_DATE_SQL = f"""WITH {_SUMMARY_CTE}
SELECT a.file_name,
       CASE WHEN a.date_pos IS NOT NULL THEN f.business_date ELSE DATE '2025-05-01' END AS digest_date,
       CASE WHEN a.date_pos IS NOT NULL THEN 'file' ELSE 'as_of' END AS date_source
FROM accepted a LEFT JOIN firsts f USING (file_name)"""

TRIAGE_HINTS_SQL = f"""WITH {_SUMMARY_CTE},
hints AS (
  SELECT file_name,
         bool_or(list_contains(list_transform(string_split(upper(reason), ','), lambda x: trim(x)), 'LATE_EVENT_TIME')) AS late,
         bool_or(rank = 1 AND list_contains(list_transform(string_split(upper(reason), ','), lambda x: trim(x)),
                                            'MISSING_REQUIRED_FIELDS')) AS schema
  FROM top_rows GROUP BY file_name
)
SELECT a.file_name, coalesce(h.late, false) AS lateness_hint, coalesce(h.schema, false) AS schema_hint
FROM accepted a LEFT JOIN hints h USING (file_name)"""

INCIDENT_DIGEST_SQL = f"""WITH {_SUMMARY_CTE},
reason_lines AS (
  SELECT file_name, string_agg('- ' || coalesce(reason, '') || ': ' || CAST(violation_count AS VARCHAR), chr(10) ORDER BY rank) AS body,
         CAST(count(*) AS INTEGER) AS n
  FROM top_rows GROUP BY file_name
),
parts AS (
  SELECT a.file_name,
         CASE WHEN a.date_pos IS NOT NULL THEN f.business_date ELSE DATE '2025-05-01' END AS digest_date,
         r.body, coalesce(r.n, 0) AS top_lines,
         CASE WHEN a.total_pos IS NOT NULL THEN 'kpi total_events: ' || coalesce(f.total_text, '') END AS k1,
         CASE WHEN a.invalid_pos IS NOT NULL THEN 'kpi invalid_events: ' || coalesce(f.invalid_text, '') END AS k2,
         CASE WHEN a.rate_pos IS NOT NULL THEN 'kpi invalid_rate: ' || coalesce(f.rate_text, '') END AS k3
  FROM accepted a LEFT JOIN firsts f USING (file_name) LEFT JOIN reason_lines r USING (file_name)
)
SELECT file_name, digest_date,
       concat_ws(chr(10), 'business_date: ' || coalesce(strftime(digest_date, '%Y-%m-%d'), ''), body, k1, k2, k3) AS digest,
       top_lines
FROM parts"""

INCIDENT_DIGEST_PER_DATE_SQL = f"""WITH {_SUMMARY_CTE},
dated AS (SELECT * FROM loaded WHERE has_date),
day_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, business_date ORDER BY violation_count DESC, line_no) AS r
  FROM dated WHERE violation_count IS NOT NULL
),
day_lines AS (
  SELECT file_name, business_date,
         string_agg('- ' || coalesce(reason, '') || ': ' || CAST(violation_count AS VARCHAR), chr(10) ORDER BY r) AS body,
         CAST(count(*) AS INTEGER) AS n
  FROM day_ranked WHERE r <= 10 GROUP BY file_name, business_date
),
day_first AS (
  SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY file_name, business_date ORDER BY line_no) = 1
)
SELECT f.file_name, f.business_date,
       concat_ws(chr(10), 'business_date: ' || coalesce(strftime(f.business_date, '%Y-%m-%d'), ''), l.body,
                 CASE WHEN f.has_total THEN 'kpi total_events: ' || f.total_text END,
                 CASE WHEN f.has_invalid THEN 'kpi invalid_events: ' || f.invalid_text END,
                 CASE WHEN f.has_rate THEN 'kpi invalid_rate: ' || f.rate_text END) AS digest,
       coalesce(l.n, 0) AS top_lines
FROM day_first f LEFT JOIN day_lines l
  ON l.file_name = f.file_name AND l.business_date IS NOT DISTINCT FROM f.business_date"""


# NDJSON feed lines landed under the nine-field event schema: a key that is absent or JSON null gives
# NULL, a value of another JSON type gives NULL for integer and number fields, text fields keep any
# value's text, blank lines give no row and a line that is not a JSON object gives an all-NULL row.
_FEED_CTE = r"""
valid AS (
  SELECT file_name, line_no, line, arrived_at,
         regexp_full_match(line, '[ \t\r\n]*') AS is_blank,
         CASE WHEN json_valid(line) THEN line END AS valid_json
  FROM feed_lines
),
feed AS (
  SELECT *, coalesce(json_type(valid_json) = 'OBJECT', false) AS is_object FROM valid
),
objects AS (
  SELECT *, CASE WHEN is_object THEN valid_json END AS j FROM feed
),
landed AS (
  SELECT file_name, line_no, arrived_at,
    CASE WHEN is_object AND json_type(j, '$.event_time') <> 'NULL' THEN json_extract_string(j, '$.event_time') END AS event_time,
    CASE WHEN is_object AND json_type(j, '$.store_id') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.store_id') AS INTEGER) END AS store_id,
    CASE WHEN is_object AND json_type(j, '$.sku') <> 'NULL' THEN json_extract_string(j, '$.sku') END AS sku,
    CASE WHEN is_object AND json_type(j, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract_string(j, '$.price') AS DOUBLE)
         WHEN is_object AND json_type(j, '$.price') = 'VARCHAR' AND json_extract_string(j, '$.price') = 'NaN'
         THEN CAST('NaN' AS DOUBLE) END AS price,
    CASE WHEN is_object AND json_type(j, '$.quantity') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN is_object AND json_type(j, '$.channel') <> 'NULL' THEN json_extract_string(j, '$.channel') END AS channel,
    CASE WHEN is_object AND json_type(j, '$.payment_type') <> 'NULL' THEN json_extract_string(j, '$.payment_type') END AS payment_type,
    CASE WHEN is_object AND json_type(j, '$.txn_id') <> 'NULL' THEN json_extract_string(j, '$.txn_id') END AS txn_id,
    CASE WHEN is_object AND json_type(j, '$.injected_issue') <> 'NULL' THEN json_extract_string(j, '$.injected_issue') END AS injected_issue
  FROM objects WHERE NOT is_blank
)"""

_EVENT_FIELDS_SQL = "event_time, store_id, sku, price, quantity, channel, payment_type, txn_id, injected_issue"

BRONZE_STREAM_INGEST_SQL = f"""WITH {_FEED_CTE}
SELECT {_EVENT_FIELDS_SQL} FROM landed"""

BRONZE_STREAM_RESTART_SQL = BRONZE_STREAM_INGEST_SQL

FEED_CORRUPT_QUARANTINE_SQL = f"""WITH {_FEED_CTE}
SELECT file_name, line_no, line AS corrupt_record FROM feed WHERE NOT is_blank AND NOT is_object"""

FEED_FILE_INVENTORY_SQL = f"""WITH {_FEED_CTE}
SELECT file_name, timezone('UTC', min(arrived_at)) AS arrived_at,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(is_blank) AS BIGINT) AS blank_lines,
       CAST(count_if(NOT is_blank AND NOT is_object) AS BIGINT) AS corrupt_lines,
       CAST(count_if(NOT is_blank AND is_object) AS BIGINT) AS events,
       CAST(count_if(NOT is_blank AND is_object AND coalesce(json_type(j, '$.store_id'), 'NULL') = 'NULL') AS BIGINT)
         AS missing_store
FROM objects GROUP BY file_name"""

_FEED_EVAL = evaluated_events_cte(
    as_of="arrived_at", source="landed", utc_column="arrived_at"
)

STREAMING_VALIDATION_SQL = f"""WITH {_FEED_CTE}, {_FEED_EVAL}
SELECT {_EVENT_FIELDS_SQL}, event_ts, rule_missing_required, rule_negative_price, rule_quantity_spike,
       rule_late_event, is_valid, violation_reasons, dq_status
FROM evaluated"""

FEED_TO_GOLD_DAILY_SQL = f"""WITH {_FEED_CTE}, {_FEED_EVAL}
SELECT business_date,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count_if(dq_status = 'valid') AS BIGINT) AS valid_events,
       CAST(count_if(dq_status = 'invalid') AS BIGINT) AS invalid_events,
       CAST(count_if(dq_status = 'undecided') AS BIGINT) AS undecided_events,
       count_if(dq_status = 'invalid') * 100.0 / count(*) AS invalid_rate
FROM evaluated GROUP BY business_date"""

VIOLATIONS_FOR_DATE_REASON_SQL = f"""WITH {_EVAL},
cells AS (
  SELECT business_date, violation_reasons, count(*) AS n FROM evaluated WHERE dq_status = 'invalid'
  GROUP BY ALL ORDER BY n DESC, business_date DESC NULLS LAST, violation_reasons LIMIT 1
)
SELECT e.event_time, e.store_id, e.sku, e.price, e.quantity, e.channel, e.payment_type, e.txn_id, e.injected_issue,
       e.id, e.batch_id, e.ingest_ts, e.event_ts, e.violation_reasons
FROM evaluated e JOIN cells c
  ON e.business_date IS NOT DISTINCT FROM c.business_date AND e.violation_reasons = c.violation_reasons
WHERE e.dq_status = 'invalid'"""

STORE_FAULT_DETECTION_SQL = f"""WITH {_EVAL},
long AS (
  SELECT store_id, 'MISSING_REQUIRED_FIELDS' AS rule_code,
         coalesce(injected_issue IN ('MISSING_STORE_ID', 'NULL_SKU'), false) AS lab, coalesce(rule_missing_required, false) AS flag
  FROM evaluated
  UNION ALL SELECT store_id, 'NEGATIVE_PRICE', coalesce(injected_issue = 'NEGATIVE_PRICE', false), coalesce(rule_negative_price, false) FROM evaluated
  UNION ALL SELECT store_id, 'QUANTITY_SPIKE', coalesce(injected_issue = 'QUANTITY_SPIKE', false), coalesce(rule_quantity_spike, false) FROM evaluated
  UNION ALL SELECT store_id, 'LATE_EVENT_TIME', coalesce(injected_issue = 'LATE_EVENT_TIME', false), coalesce(rule_late_event, false) FROM evaluated
),
c AS (
  SELECT store_id, rule_code, CAST(count_if(lab) AS BIGINT) AS labelled, CAST(count_if(flag) AS BIGINT) AS flagged,
         CAST(count_if(lab AND flag) AS BIGINT) AS caught
  FROM long GROUP BY store_id, rule_code
)
SELECT store_id, rule_code, labelled, flagged, caught,
       CASE WHEN flagged > 0 THEN caught / flagged END AS precision,
       CASE WHEN labelled > 0 THEN caught / labelled END AS recall
FROM c"""

DIGEST_WITH_TREND_SQL = f"""WITH d AS ({INCIDENT_DIGEST_SQL}), t AS ({DIGEST_SEVEN_DAY_TREND_SQL})
SELECT d.file_name, d.digest_date,
       concat_ws(chr(10), d.digest,
         CASE WHEN t.total_7d IS NOT NULL THEN
           'trend 7d: ' || t.invalid_7d || ' of ' || t.total_7d || ' events invalid (' ||
           printf('%.2f', t.invalid_rate_7d) || '%) over ' || t.days_present || ' days' END) AS digest,
       d.top_lines, t.total_7d, t.invalid_7d, t.invalid_rate_7d
FROM d LEFT JOIN t ON d.digest_date = t.business_date"""


def _outcome_sql(late_days: int, spike: int) -> str:
    return f"""SELECT CASE WHEN NOT (m OR n OR q OR l) THEN 'valid' WHEN (m OR n OR q OR l) THEN 'invalid' ELSE 'undecided' END AS dq_status,
       concat_ws(', ', CASE WHEN m THEN 'MISSING_REQUIRED_FIELDS' END, CASE WHEN n THEN 'NEGATIVE_PRICE' END,
                 CASE WHEN q THEN 'QUANTITY_SPIKE' END, CASE WHEN l THEN 'LATE_EVENT_TIME' END) AS violation_reasons
FROM (SELECT rule_missing_required AS m, rule_negative_price AS n, quantity >= {int(spike)} AS q,
             event_ts < ingest_ts - INTERVAL {int(late_days)} DAY AS l FROM evaluated)"""


RULE_SETTINGS_DIFF_SQL = f"""WITH {_EVAL},
cur AS ({_outcome_sql(2, 250)}),
cand AS ({_outcome_sql(3, 300)}),
c AS (SELECT dq_status, violation_reasons, count(*) AS n FROM cur GROUP BY ALL),
d AS (SELECT dq_status, violation_reasons, count(*) AS n FROM cand GROUP BY ALL)
SELECT coalesce(c.dq_status, d.dq_status) AS dq_status, coalesce(c.violation_reasons, d.violation_reasons) AS violation_reasons,
       CAST(coalesce(c.n, 0) AS BIGINT) AS current_rows, CAST(coalesce(d.n, 0) AS BIGINT) AS candidate_rows,
       CAST(coalesce(d.n, 0) - coalesce(c.n, 0) AS BIGINT) AS change
FROM c FULL JOIN d ON c.dq_status = d.dq_status AND c.violation_reasons = d.violation_reasons"""

LATE_ARRIVAL_BACKLOG_SQL = f"""WITH {_EVAL},
p AS (SELECT business_date, min(published_at) AS a, max(published_at) AS z FROM gold_publish_log GROUP BY business_date)
SELECT e.business_date, any_value(timezone('UTC', p.a)) AS first_published_at, any_value(timezone('UTC', p.z)) AS last_published_at,
       CAST(count(*) AS BIGINT) AS total_events,
       CAST(count(*) FILTER (WHERE e.ingest_ts > p.a) AS BIGINT) AS backlog_events,
       CAST(count(*) FILTER (WHERE e.ingest_ts > p.a AND e.dq_status = 'invalid') AS BIGINT) AS backlog_invalid_events,
       CAST(count(*) FILTER (WHERE e.ingest_ts > p.z) AS BIGINT) AS open_events
FROM evaluated e LEFT JOIN p ON e.business_date IS NOT DISTINCT FROM p.business_date
GROUP BY e.business_date"""


VALIDATION_RUN_HISTORY_SQL = """WITH runs AS (SELECT DISTINCT CAST(timezone('UTC', ingest_ts) AS DATE) + INTERVAL 1 DAY AS run_at FROM pos_events),
numbered AS (SELECT *, row_number() OVER () AS row_id FROM pos_events),
read_rows AS (SELECT * FROM numbered JOIN runs ON timezone('UTC', ingest_ts) < run_at),""" + evaluated_events_cte(
    as_of="run_at", source="read_rows"
) + """,
followed AS (SELECT *, lag(dq_status) OVER (PARTITION BY row_id ORDER BY run_at) AS last_status FROM evaluated)
SELECT run_at, CAST(count(*) AS BIGINT) AS bronze_count,
       CAST(count_if(dq_status = 'valid') AS BIGINT) AS silver_count,
       CAST(count_if(dq_status = 'invalid') AS BIGINT) AS violation_count,
       CAST(count_if(dq_status = 'undecided') AS BIGINT) AS undecided_count,
       CAST(count_if(last_status = 'valid' AND dq_status <> 'valid') AS BIGINT) AS left_silver
FROM followed GROUP BY run_at"""

REDELIVERED_FEED_FILES_SQL = f"""WITH {_FEED_CTE},
files AS (
  SELECT file_name, timezone('UTC', min(arrived_at)) AS arrived_at, list((line_no, line) ORDER BY line_no, line) AS content,
         CAST(count_if(NOT is_blank AND is_object) AS BIGINT) AS events
  FROM objects GROUP BY file_name HAVING count_if(NOT is_blank AND is_object) > 0
),
ranked AS (
  SELECT *, first_value(file_name) OVER w AS original_file, first_value(arrived_at) OVER w AS original_arrived_at
  FROM files WINDOW w AS (PARTITION BY content ORDER BY arrived_at, file_name)
)
SELECT file_name, arrived_at, original_file, original_arrived_at, events FROM ranked WHERE file_name <> original_file"""
