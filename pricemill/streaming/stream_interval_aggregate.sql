-- The streamed interval aggregate ends equal to the batch one: average finite low, 1995-01-01..2000-01-01.
SELECT ticker, avg(low) AS value
FROM daily_bars
WHERE trade_date BETWEEN DATE '1995-01-01' AND DATE '2000-01-01' AND isfinite(low)
GROUP BY ticker
