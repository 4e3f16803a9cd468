-- Mean finite close per ticker.
SELECT ticker, avg(close) AS value FROM daily_bars WHERE isfinite(close) GROUP BY ticker
