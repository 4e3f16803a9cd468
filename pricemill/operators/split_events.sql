-- Split days per ticker with their ratio and row count.
SELECT ticker, trade_date, split_ratio, count(*) AS bars
FROM daily_bars WHERE isfinite(split_ratio) AND split_ratio <> 1.0
GROUP BY ALL
