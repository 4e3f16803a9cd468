-- Per ticker and Monday-based week: bars and finite volume of bars received by week end + 7 days.
SELECT ticker, CAST(date_trunc('week', trade_date) AS DATE) AS week, count(*) AS bars,
       sum(volume) FILTER (WHERE isfinite(volume)) AS volume
FROM daily_bars
WHERE epoch(received_at) <= (CAST(date_trunc('week', trade_date) AS DATE) - DATE '1970-01-01' + 14) * 86400
GROUP BY ALL
