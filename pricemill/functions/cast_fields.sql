-- Typed fields of every price line: strict date and finite doubles, else null.
SELECT file_path, line_no, string_split(line, ',')[1] AS ticker, CASE WHEN regexp_matches(regexp_replace(string_split(line, ',')[2], '\r$', ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(string_split(line, ',')[2], '\r$', ''), '%Y-%m-%d') AS DATE) END AS trade_date, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[3], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[3], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[3], '\r$', '')) AS DOUBLE) END AS open, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[4], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[4], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[4], '\r$', '')) AS DOUBLE) END AS high, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[5], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[5], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[5], '\r$', '')) AS DOUBLE) END AS low, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[6], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[6], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[6], '\r$', '')) AS DOUBLE) END AS close, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[7], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[7], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[7], '\r$', '')) AS DOUBLE) END AS volume, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[8], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[8], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[8], '\r$', '')) AS DOUBLE) END AS ex_dividend, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[9], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[9], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[9], '\r$', '')) AS DOUBLE) END AS split_ratio, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[10], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[10], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[10], '\r$', '')) AS DOUBLE) END AS adj_open, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[11], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[11], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[11], '\r$', '')) AS DOUBLE) END AS adj_high, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[12], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[12], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[12], '\r$', '')) AS DOUBLE) END AS adj_low, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[13], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[13], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[13], '\r$', '')) AS DOUBLE) END AS adj_close, CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[14], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[14], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[14], '\r$', '')) AS DOUBLE) END AS adj_volume FROM price_lines
