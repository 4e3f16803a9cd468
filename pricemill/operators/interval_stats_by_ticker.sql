-- Count, mean, min and max of the finite close per ticker over 1995-01-01..2000-01-01.
SELECT ticker, count(*) AS n, avg(close) AS avg_close, min(close) AS min_close, max(close) AS max_close
FROM daily_bars
WHERE trade_date BETWEEN DATE '1995-01-01' AND DATE '2000-01-01' AND isfinite(close)
GROUP BY ticker
