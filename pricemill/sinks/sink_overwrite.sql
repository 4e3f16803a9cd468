-- After overwriting: the maximum finite close per ticker.
SELECT ticker, max(close) AS value FROM daily_bars WHERE isfinite(close) GROUP BY ticker
