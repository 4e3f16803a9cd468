-- Ticker and day pairs with several rows, with the number of price versions and feeds.
SELECT ticker, trade_date, count(*) AS copies,
       count(DISTINCT {'o': open, 'h': high, 'l': low, 'c': close}) AS versions,
       count(DISTINCT feed_file) AS feeds
FROM daily_bars GROUP BY ticker, trade_date HAVING count(*) >= 2
