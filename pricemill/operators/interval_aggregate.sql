-- Average finite low per ticker over bars dated 1995-01-01..2000-01-01, both included.
SELECT ticker, avg(low) AS value
FROM daily_bars
WHERE trade_date BETWEEN DATE '1995-01-01' AND DATE '2000-01-01' AND isfinite(low)
GROUP BY ticker
