-- Stored spellings of tickers whose trimmed upper-case form has several spellings.
WITH t AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS canonical, ticker, count(*) AS rows
  FROM daily_bars GROUP BY ticker
)
SELECT canonical, ticker, rows FROM t
QUALIFY count(*) OVER (PARTITION BY canonical) >= 2
