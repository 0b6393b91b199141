"""DuckDB statements of what the jobs in ``causes.py`` return, written without their shortcuts."""

from rowcheck.plans.sql_checks import evaluated_events_cte

_EVAL = evaluated_events_cte()

INVALID_HOTSPOTS_SQL = f"""WITH {_EVAL},
rows AS (SELECT store_id, sku, channel, CAST(hour(event_ts) AS INT) AS event_hour, (dq_status = 'invalid')::INT AS bad FROM evaluated),
totals AS (SELECT count(*)::HUGEINT AS t, sum(bad)::HUGEINT AS i FROM rows),
cells AS (
  SELECT store_id, sku, channel, event_hour, count(*)::HUGEINT AS n, sum(bad)::HUGEINT AS b,
         4 - (grouping(store_id) + grouping(sku) + grouping(channel) + grouping(event_hour)) AS size
  FROM rows GROUP BY CUBE (store_id, sku, channel, event_hour)
),
honest AS (
  SELECT *, b * t - n * i AS excess FROM cells, totals
  WHERE size > 0 AND size = (store_id IS NOT NULL)::INT + (sku IS NOT NULL)::INT + (channel IS NOT NULL)::INT + (event_hour IS NOT NULL)::INT
),
kept AS (
  SELECT * FROM honest h WHERE excess > 0 AND NOT EXISTS (
    SELECT 1 FROM honest p WHERE p.size < h.size AND p.excess >= h.excess
      AND (p.store_id IS NULL OR p.store_id = h.store_id) AND (p.sku IS NULL OR p.sku = h.sku)
      AND (p.channel IS NULL OR p.channel = h.channel) AND (p.event_hour IS NULL OR p.event_hour = h.event_hour))
)
SELECT CAST(row_number() OVER w AS INT) AS position, store_id, sku, channel, event_hour, CAST(n AS BIGINT) AS total_events,
       CAST(b AS BIGINT) AS invalid_events, excess::DOUBLE / t::DOUBLE AS excess_invalid
FROM kept WINDOW w AS (ORDER BY excess DESC, store_id NULLS LAST, sku NULLS LAST, channel NULLS LAST, event_hour NULLS LAST)
ORDER BY position LIMIT 20"""

DOUBLE_SCANS_SQL = f"""WITH {_EVAL},
scans AS (
  SELECT DISTINCT event_time, store_id, sku, price, quantity, channel, payment_type, txn_id, injected_issue, event_ts FROM evaluated
  WHERE store_id IS NOT NULL AND sku IS NOT NULL AND event_ts IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND quantity > 0
),
gaps AS (
  SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 3 SECOND, true)::INT AS starts
  FROM scans WINDOW w AS (PARTITION BY store_id, sku, price ORDER BY event_ts)
),
bursts AS (
  SELECT *, sum(starts) OVER (PARTITION BY store_id, sku, price ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
)
SELECT store_id, sku, price, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts, CAST(count(*) AS BIGINT) AS events,
       sum(price * quantity) AS amount
FROM bursts GROUP BY store_id, sku, price, burst HAVING count(*) > 1"""

_FITS = """(price >= CAST(round(CAST(base_price AS DECIMAL(18,4)) * 0.85, 2) AS DOUBLE)
  AND price <= CAST(round(CAST(base_price AS DECIMAL(18,4)) * 1.15, 2) AS DOUBLE) AND NOT isnan(price))"""

SILVER_PRICE_REVIEW_SQL = f"""WITH {_EVAL}
SELECT event_time, store_id, e.sku, price, quantity, channel, payment_type, txn_id, injected_issue, id, batch_id, ingest_ts, event_ts,
       base_price, CASE WHEN base_price <> 0 THEN price / base_price END AS price_ratio
FROM evaluated e JOIN sku_catalog c ON e.sku = c.sku WHERE is_valid AND NOT {_FITS}"""

SKU_REPAIR_SUGGESTIONS_SQL = f"""WITH unlisted AS (
  SELECT sku, upper(trim(sku, chr(160) || chr(9) || chr(10) || ' ')) AS clean, price FROM pos_events
  WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM sku_catalog)
)
SELECT u.sku, c.sku AS suggested_sku, CAST(levenshtein(clean, c.sku) AS INT) AS distance, CAST(count(*) AS BIGINT) AS events,
       CAST(count_if(coalesce({_FITS}, false)) AS BIGINT) AS fitting_events
FROM unlisted u JOIN sku_catalog c ON levenshtein(clean, c.sku) <= 2 GROUP BY ALL"""

BUSINESS_DATE_COMPLETENESS_SQL = f"""WITH {_EVAL},
span AS (SELECT min(CAST(ingest_ts AS DATE)) AS first, max(CAST(ingest_ts AS DATE)) AS last FROM evaluated),
lags AS (
  SELECT business_date AS d, last, greatest(CAST(ingest_ts AS DATE) - business_date, 0) AS lag FROM evaluated, span
  WHERE business_date BETWEEN first AND last
),
delays AS (SELECT unnest(range(1, (SELECT max(lag) FROM lags) + 1)) AS k),
factors AS (
  SELECT k, coalesce(count_if(lag <= k) / nullif(count_if(lag <= k - 1), 0), 1.0) AS f
  FROM delays LEFT JOIN lags ON d + k::INT <= last GROUP BY k
),
dates AS (SELECT d, last - d AS age, count(*) AS n FROM lags GROUP BY ALL),
complete AS (SELECT d, age, n, 1.0 / coalesce((SELECT product(f) FROM factors WHERE k > age), 1.0) AS c FROM dates)
SELECT d AS business_date, CAST(age AS INT) AS age_days, CAST(n AS BIGINT) AS arrived_events, c AS completeness, n / c AS expected_events
FROM complete"""

GOLD_PUBLICATION_HISTORY_SQL = f"""WITH {_EVAL},
log AS (SELECT DISTINCT business_date AS d, timezone('UTC', published_at) AS p FROM gold_publish_log WHERE published_at IS NOT NULL),
shown AS (
  SELECT d, p, count(e.batch_id) AS n, count_if(coalesce(dq_status = 'invalid', false)) AS bad
  FROM log LEFT JOIN evaluated e ON e.business_date IS NOT DISTINCT FROM d AND ingest_ts <= p GROUP BY d, p
),
rates AS (SELECT *, CASE WHEN n > 0 THEN bad * 100.0 / n END AS r FROM shown)
SELECT d AS business_date, p AS published_at, CAST(n AS BIGINT) AS total_events, CAST(bad AS BIGINT) AS invalid_events, r AS invalid_rate,
       CAST(n - lag(n) OVER w AS BIGINT) AS added_events, r - lag(r) OVER w AS rate_change
FROM rates WINDOW w AS (PARTITION BY d ORDER BY p)"""

DAILY_REVENUE_DISTORTION_SQL = f"""WITH {_EVAL},
amounts AS (SELECT *, CASE WHEN isfinite(price) THEN price * quantity END AS amount FROM evaluated)
SELECT business_date, coalesce(sum(amount), 0) AS bronze_revenue,
       coalesce(sum(amount) FILTER (dq_status = 'valid'), 0) AS silver_revenue,
       coalesce(sum(amount) FILTER (dq_status = 'invalid'), 0) AS rejected_revenue,
       CAST(count_if(amount IS NULL) AS BIGINT) AS no_amount_events
FROM amounts GROUP BY business_date"""


SILENT_STORES_SQL = f"""WITH {_EVAL},
span AS (SELECT min(ingest_ts) AS first, max(ingest_ts) AS last FROM evaluated),
signs AS (SELECT store_id, least(coalesce(event_ts, ingest_ts), ingest_ts) AS sign FROM evaluated WHERE store_id IS NOT NULL),
pauses AS (
  SELECT store_id, sign AS silent_from, lead(sign) OVER (PARTITION BY store_id ORDER BY sign) AS silent_until, last
  FROM signs, span WHERE sign >= first
)
SELECT store_id, silent_from, silent_until FROM pauses WHERE coalesce(silent_until, last) - silent_from > INTERVAL 6 HOUR"""
