-- One bar per ticker and day: the latest received, ties to the greatest feed file.
SELECT * FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC, feed_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, ex_dividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_open DESC NULLS LAST, adj_high DESC NULLS LAST, adj_low DESC NULLS LAST, adj_close DESC NULLS LAST, adj_volume DESC NULLS LAST) = 1
