-- Per ticker, first and last trading day and the pooled finite low and high.
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
       min(least(CASE WHEN isfinite(high) THEN high END, CASE WHEN isfinite(low) THEN low END)) AS low,
       max(greatest(CASE WHEN isfinite(high) THEN high END, CASE WHEN isfinite(low) THEN low END)) AS high
FROM daily_bars GROUP BY ticker
