-- Every bar with the calendar year of its trade date.
SELECT ticker, trade_date, CAST(year(trade_date) AS INTEGER) AS year FROM daily_bars
