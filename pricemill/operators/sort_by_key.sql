-- Mean finite close per ticker over the whole span, in ticker order.
SELECT ticker, avg(close) AS value FROM daily_bars WHERE isfinite(close) GROUP BY ticker ORDER BY ticker
