-- Tickers linked by a return correlation >= 0.8 over >= 60 common days, grouped
-- into connected components named by their smallest ticker (brute force).
WITH RECURSIVE cur AS (
  SELECT ticker, trade_date, close FROM daily_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY received_at DESC, feed_file DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, ex_dividend DESC NULLS LAST, split_ratio DESC NULLS LAST, adj_open DESC NULLS LAST, adj_high DESC NULLS LAST, adj_low DESC NULLS LAST, adj_close DESC NULLS LAST, adj_volume DESC NULLS LAST) = 1
), lagged AS (
  SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM cur
), r AS (
  SELECT ticker, trade_date, ln(close / prev) AS r FROM lagged
  WHERE isfinite(close) AND close > 0 AND isfinite(prev) AND prev > 0
), pairs AS (
  SELECT a.ticker AS s, b.ticker AS d
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.ticker < b.ticker
  GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 60 AND var_pop(a.r) > 0 AND var_pop(b.r) > 0 AND corr(a.r, b.r) >= 0.8
), edges AS (
  SELECT s, d FROM pairs UNION SELECT d, s FROM pairs
), reach(node, comp) AS (
  SELECT s, s FROM edges
  UNION
  SELECT e.d, reach.comp FROM reach JOIN edges e ON e.s = reach.node
), lab AS (
  SELECT node, min(comp) AS group_id FROM reach GROUP BY node
)
SELECT node AS ticker, group_id, count(*) OVER (PARTITION BY group_id) AS size FROM lab
