-- The close of every bar.
SELECT ticker, close AS value FROM daily_bars
