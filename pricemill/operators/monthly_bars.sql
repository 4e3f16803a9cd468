-- Monthly bars per ticker from the latest received bar of each ticker and day.
WITH cur AS (
  SELECT * FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
                             ORDER BY received_at DESC, feed_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, ex_dividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_open DESC NULLS LAST, adj_high DESC NULLS LAST, adj_low DESC NULLS LAST, adj_close DESC NULLS LAST, adj_volume DESC NULLS LAST) = 1
)
SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month,
       arg_min(open, trade_date) FILTER (WHERE isfinite(open)) AS open,
       max(high) FILTER (WHERE isfinite(high)) AS high,
       min(low) FILTER (WHERE isfinite(low)) AS low,
       arg_max(close, trade_date) FILTER (WHERE isfinite(close)) AS close,
       sum(volume) FILTER (WHERE isfinite(volume)) AS volume,
       count(*) AS days
FROM cur GROUP BY ALL
