-- Every valid interval request answered over the daily bars.
WITH q AS (SELECT request_id, op, field, CASE WHEN regexp_matches(start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS s, CASE WHEN regexp_matches(end_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END AS e FROM job_requests
  WHERE op IN ('avg', 'min', 'max') AND field IN ('close', 'low', 'high')),
 v AS (SELECT * FROM q WHERE s IS NOT NULL AND e IS NOT NULL),
 b AS (SELECT ticker, trade_date, field, value FROM daily_bars UNPIVOT (value FOR field IN (close, low, high)) WHERE isfinite(value))
SELECT v.request_id, b.ticker,
 CASE any_value(v.op) WHEN 'avg' THEN avg(b.value) WHEN 'min' THEN min(b.value) ELSE max(b.value) END AS value
FROM v JOIN b ON b.field = v.field AND b.trade_date BETWEEN v.s AND v.e
GROUP BY v.request_id, b.ticker
