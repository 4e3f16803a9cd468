-- Yearly pooled range per ticker with the earliest dates the low and the high were reached.
WITH p AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, trade_date, price
  FROM daily_bars UNPIVOT (price FOR side IN (high, low))
  WHERE isfinite(price)
), r AS (
  SELECT ticker, year, min(price) AS low, max(price) AS high FROM p GROUP BY ticker, year
)
SELECT r.ticker, r.year, r.low,
       (SELECT min(trade_date) FROM p WHERE p.ticker = r.ticker AND p.year = r.year AND p.price = r.low) AS low_date,
       r.high,
       (SELECT min(trade_date) FROM p WHERE p.ticker = r.ticker AND p.year = r.year AND p.price = r.high) AS high_date,
       r.high - r.low AS difference
FROM r
