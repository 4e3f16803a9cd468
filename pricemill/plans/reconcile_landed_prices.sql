-- Ticker-days of landed lines and stored bars, compared by their closes.
WITH fields AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM price_lines
), landed AS (
  SELECT f[1] AS ticker,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS trade_date,
         list_transform([f[4], f[5], f[6]], lambda x: CASE WHEN regexp_full_match(x, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(x) AS DOUBLE) END) AS prices
  FROM fields WHERE len(f) >= 6
), lines AS (
  SELECT ticker, trade_date, prices[3] AS close FROM landed
  WHERE trade_date IS NOT NULL AND len(list_filter(prices, lambda x: isfinite(x))) = 3
), by_line AS (
  SELECT ticker, trade_date, count(*) AS lines, list(DISTINCT close) AS closes FROM lines GROUP BY ticker, trade_date
), by_bar AS (
  SELECT ticker, trade_date, count(*) AS bars, list(DISTINCT close) FILTER (isfinite(close)) AS closes
  FROM daily_bars GROUP BY ticker, trade_date
)
SELECT ticker, trade_date, coalesce(l.lines, 0) AS lines, coalesce(b.bars, 0) AS bars,
       CASE WHEN b.bars IS NULL THEN 'missing_bar' WHEN l.lines IS NULL THEN 'missing_line'
            WHEN list_has_all(coalesce(b.closes, []), l.closes) THEN 'same' ELSE 'different' END AS status
FROM by_line l FULL JOIN by_bar b USING (ticker, trade_date)
