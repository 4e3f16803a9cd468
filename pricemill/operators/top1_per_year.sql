-- Each year's widest pooled range; ties to the smallest ticker.
WITH p AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, price
  FROM daily_bars UNPIVOT (price FOR side IN (high, low))
  WHERE isfinite(price)
), r AS (
  SELECT ticker, year, min(price) AS low, max(price) AS high, max(price) - min(price) AS difference
  FROM p GROUP BY ticker, year
)
SELECT year, ticker, low, high, difference FROM r
QUALIFY row_number() OVER (PARTITION BY year ORDER BY difference DESC, ticker) = 1
