-- Bars dated 1995-01-01..2000-01-01, both included.
SELECT ticker, trade_date, high, low, close FROM daily_bars
WHERE trade_date BETWEEN DATE '1995-01-01' AND DATE '2000-01-01'
