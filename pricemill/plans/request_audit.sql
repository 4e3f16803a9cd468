-- Every interval request: run or refused with the first reason, tickers answered and bars used.
WITH q AS (
  SELECT request_id, op, field, CASE WHEN regexp_matches(start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END AS s, CASE WHEN regexp_matches(end_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END AS e,
    CASE WHEN op IS NULL OR op NOT IN ('avg', 'min', 'max') THEN 'bad_op'
      WHEN field IS NULL OR field NOT IN ('close', 'low', 'high') THEN 'bad_field'
      WHEN CASE WHEN regexp_matches(start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(start_date, '%m/%d/%Y') AS DATE) END IS NULL THEN 'bad_start_date'
      WHEN CASE WHEN regexp_matches(end_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(end_date, '%m/%d/%Y') AS DATE) END IS NULL THEN 'bad_end_date' END AS reason
  FROM job_requests
), b AS (
  SELECT ticker, trade_date, field, value FROM daily_bars UNPIVOT (value FOR field IN (close, low, high)) WHERE isfinite(value)
), per AS (
  SELECT q.request_id, count(DISTINCT b.ticker) AS tickers, count(*) AS bars
  FROM q JOIN b ON q.reason IS NULL AND b.field = q.field AND b.trade_date BETWEEN q.s AND q.e
  GROUP BY q.request_id
)
SELECT q.request_id, CASE WHEN q.reason IS NULL THEN 'run' ELSE 'refused' END AS status, q.reason,
  coalesce(per.tickers, 0) AS tickers, coalesce(per.bars, 0) AS bars
FROM q LEFT JOIN per USING (request_id)
