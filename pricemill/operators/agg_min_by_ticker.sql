-- Smallest finite low per ticker.
SELECT ticker, min(low) AS value FROM daily_bars WHERE isfinite(low) GROUP BY ticker
