-- Growth of a holding kept only while the 20-day average exceeds the 50-day one.
WITH days AS (
  SELECT ticker, trade_date, adj_close AS price FROM daily_bars
  QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY received_at DESC, feed_file DESC, CASE WHEN isfinite(adj_close) THEN adj_close END DESC NULLS LAST
  ) = 1
), prices AS (
  SELECT * FROM days WHERE isfinite(price) AND price > 0
), means AS (
  SELECT ticker, lead(price) OVER w / price AS growth, row_number() OVER w AS day,
         avg(price) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 19 PRECEDING) AS fast,
         avg(price) OVER (PARTITION BY ticker ORDER BY trade_date ROWS 49 PRECEDING) AS slow
  FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), steps AS (
  SELECT ticker, growth, fast - slow > 1e-9 * slow AS held FROM means WHERE day >= 50 AND growth IS NOT NULL
)
SELECT ticker, count(*) AS steps, count(*) FILTER (held) AS held_steps,
       coalesce(product(growth) FILTER (held), 1) AS strategy_growth, product(growth) AS keep_growth
FROM steps GROUP BY ticker
