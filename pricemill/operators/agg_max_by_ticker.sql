-- Largest finite high per ticker.
SELECT ticker, max(high) AS value FROM daily_bars WHERE isfinite(high) GROUP BY ticker
