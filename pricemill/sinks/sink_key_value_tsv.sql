-- ticker<TAB>max finite high lines.
SELECT ticker || chr(9) || CAST(max(high) AS VARCHAR) AS line
FROM daily_bars WHERE isfinite(high) GROUP BY ticker
