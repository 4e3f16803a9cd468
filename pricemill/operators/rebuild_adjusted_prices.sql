-- Prices and volume adjusted by all later splits of the ticker.
WITH newest AS (
  SELECT * FROM daily_bars
  QUALIFY rank() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC, feed_file DESC) = 1
), days AS (
  SELECT ticker, trade_date,
         max(open) FILTER (isfinite(open)) AS open, max(high) FILTER (isfinite(high)) AS high,
         max(low) FILTER (isfinite(low)) AS low, max(close) FILTER (isfinite(close)) AS close,
         max(volume) FILTER (isfinite(volume)) AS volume,
         max(split_ratio) FILTER (isfinite(split_ratio)) AS split_ratio
  FROM newest GROUP BY ticker, trade_date
), factors AS (
  SELECT *, coalesce(product(CASE WHEN split_ratio > 0 THEN split_ratio ELSE 1 END) OVER (
              PARTITION BY ticker ORDER BY trade_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ), 1.0) AS split_factor
  FROM days
)
SELECT ticker, trade_date, split_factor, open / split_factor AS adj_open, high / split_factor AS adj_high,
       low / split_factor AS adj_low, close / split_factor AS adj_close, volume * split_factor AS adj_volume
FROM factors
