-- Runs of consecutive years won by the same ticker.
WITH p AS (
  SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, price
  FROM daily_bars UNPIVOT (price FOR side IN (high, low))
  WHERE isfinite(price)
), r AS (
  SELECT ticker, year, min(price) AS low, max(price) AS high, max(price) - min(price) AS difference
  FROM p GROUP BY ticker, year
), w AS (
  SELECT year, ticker FROM r
  QUALIFY row_number() OVER (PARTITION BY year ORDER BY difference DESC, ticker) = 1
), s AS (
  SELECT year, ticker,
         CASE WHEN lag(year) OVER (ORDER BY year) = year - 1
               AND lag(ticker) OVER (ORDER BY year) = ticker THEN 0 ELSE 1 END AS new_run
  FROM w
), g AS (
  SELECT year, ticker, sum(new_run) OVER (ORDER BY year ROWS UNBOUNDED PRECEDING) AS run FROM s
)
SELECT ticker, min(year) AS first_year, max(year) AS last_year, CAST(max(year) - min(year) + 1 AS INTEGER) AS years
FROM g GROUP BY run, ticker
