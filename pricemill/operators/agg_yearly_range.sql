-- Per ticker and year, the pooled finite highs and lows: lowest, highest, difference.
WITH p AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, price
  FROM daily_bars UNPIVOT (price FOR side IN (high, low))
  WHERE isfinite(price)
)
SELECT ticker, year, min(price) AS low, max(price) AS high, max(price) - min(price) AS difference
FROM p GROUP BY ticker, year
