-- Runs of weekdays without a bar, from each ticker's own calendar.
WITH spans AS (
  SELECT ticker, min(trade_date) AS first, max(trade_date) AS last
  FROM daily_bars WHERE isodow(trade_date) < 6 GROUP BY ticker
), weekdays AS (
  SELECT ticker, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
), numbered AS (
  SELECT ticker, day, row_number() OVER (PARTITION BY ticker ORDER BY day) AS n FROM weekdays WHERE isodow(day) < 6
), missing AS (
  SELECT ticker, day, n - row_number() OVER (PARTITION BY ticker ORDER BY day) AS run
  FROM numbered ANTI JOIN daily_bars b ON b.ticker = numbered.ticker AND b.trade_date = numbered.day
)
SELECT ticker, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM missing GROUP BY ticker, run
