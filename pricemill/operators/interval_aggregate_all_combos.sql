-- All nine op x field interval aggregates over 1995-01-01..2000-01-01.
WITH b AS (
  SELECT ticker, field, value
  FROM daily_bars
  UNPIVOT (value FOR field IN (close, low, high))
  WHERE trade_date BETWEEN DATE '1995-01-01' AND DATE '2000-01-01' AND isfinite(value)
)
SELECT 'avg' AS op, field, ticker, avg(value) AS value FROM b GROUP BY field, ticker
UNION ALL SELECT 'min', field, ticker, min(value) FROM b GROUP BY field, ticker
UNION ALL SELECT 'max', field, ticker, max(value) FROM b GROUP BY field, ticker
