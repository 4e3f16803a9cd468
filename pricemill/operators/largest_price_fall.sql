-- The deepest fall of each ticker's adjusted close from an earlier peak.
WITH days AS (
  SELECT ticker, trade_date, adj_close AS price FROM daily_bars
  QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY received_at DESC, feed_file DESC, CASE WHEN isfinite(adj_close) THEN adj_close END DESC NULLS LAST
  ) = 1
), prices AS (
  SELECT * FROM days WHERE isfinite(price) AND price > 0
), peaks AS (
  SELECT *, max(price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak FROM prices
), deepest AS (
  SELECT *, 1 - price / peak AS fall FROM peaks
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY 1 - price / peak DESC, trade_date) = 1
)
SELECT d.ticker, min(p.trade_date) AS peak_date, d.peak, d.trade_date AS trough_date, d.price AS trough, d.fall
FROM deepest d JOIN prices p ON p.ticker = d.ticker AND p.price = d.peak
GROUP BY ALL
