-- Each bar as its high and its low, tagged with the year.
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, 'high' AS side, high AS price FROM daily_bars
UNION ALL
SELECT ticker, CAST(year(trade_date) AS INTEGER), 'low', low FROM daily_bars
