-- Per calendar month, the ticker with the widest pooled range in that month.
WITH p AS (
  SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, price
  FROM daily_bars UNPIVOT (price FOR side IN (high, low))
  WHERE isfinite(price)
), r AS (
  SELECT ticker, month, min(price) AS low, max(price) AS high, max(price) - min(price) AS difference
  FROM p GROUP BY ticker, month
)
SELECT month, ticker, low, high, difference FROM r
QUALIFY row_number() OVER (PARTITION BY month ORDER BY difference DESC, ticker) = 1
