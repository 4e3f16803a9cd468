-- Bars received after their week's end + 7 days, with their delay in whole days.
SELECT ticker, trade_date, feed_file, received_at,
       CAST(floor(epoch(received_at) / 86400) - (trade_date - DATE '1970-01-01') AS INTEGER) AS delay_days
FROM daily_bars
WHERE epoch(received_at) > (CAST(date_trunc('week', trade_date) AS DATE) - DATE '1970-01-01' + 14) * 86400
