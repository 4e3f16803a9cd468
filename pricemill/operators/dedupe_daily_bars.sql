-- Distinct rows of the daily bars over all 16 columns.
SELECT DISTINCT * FROM daily_bars
