-- Per ticker and year: rows, distinct days, first and last date.
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS bars,
       count(DISTINCT trade_date) AS days, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM daily_bars GROUP BY ALL
