-- Per year, the bar with the widest |high - low|; ties to the smaller ticker, then the earlier date.
SELECT CAST(year(trade_date) AS INTEGER) AS year, ticker, trade_date,
       least(high, low) AS low, greatest(high, low) AS high, greatest(high, low) - least(high, low) AS difference
FROM daily_bars
WHERE isfinite(high) AND isfinite(low)
QUALIFY row_number() OVER (PARTITION BY year(trade_date) ORDER BY difference DESC, ticker, trade_date) = 1
