-- Per feed file, row counts by defect kind.
WITH d AS (SELECT feed_file, count(DISTINCT daily_bars) AS distinct_rows FROM daily_bars GROUP BY feed_file)
SELECT b.feed_file, count(*) AS rows,
  count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AS null_price,
  count(*) FILTER (WHERE isnan(open) OR isnan(high) OR isnan(low) OR isnan(close)) AS nan_price,
  count(*) FILTER (WHERE (isfinite(high) AND high <= 0) OR (isfinite(low) AND low <= 0) OR (isfinite(close) AND close <= 0)) AS nonpositive,
  count(*) FILTER (WHERE isfinite(high) AND isfinite(low) AND low > high) AS inverted,
  count(*) FILTER (WHERE dayofweek(trade_date) IN (0, 6)) AS weekend,
  count(*) - any_value(d.distinct_rows) AS repeats
FROM daily_bars b JOIN d USING (feed_file)
GROUP BY b.feed_file
