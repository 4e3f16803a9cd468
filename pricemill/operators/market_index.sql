-- The mean change of all tickers' adjusted closes per day, compounded from 100.
WITH days AS (
  SELECT ticker, trade_date, adj_close AS price FROM daily_bars
  QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY received_at DESC, feed_file DESC, CASE WHEN isfinite(adj_close) THEN adj_close END DESC NULLS LAST
  ) = 1
), prices AS (
  SELECT * FROM days WHERE isfinite(price) AND price > 0
), changes AS (
  SELECT trade_date, price / lag(price) OVER w AS change, trade_date - lag(trade_date) OVER w AS pause
  FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), means AS (
  SELECT trade_date, count(*) AS tickers, avg(change) AS change FROM changes WHERE pause <= 7 GROUP BY trade_date
)
SELECT trade_date, tickers, change, 100 * product(change) OVER (ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS level
FROM means
