-- Every price line with the first reason it cannot be used.
SELECT file_path, line_no, line, CASE WHEN len(string_split(line, ',')) < 6 THEN 'too_few_fields' WHEN (CASE WHEN regexp_matches(regexp_replace(string_split(line, ',')[2], '\r$', ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(regexp_replace(string_split(line, ',')[2], '\r$', ''), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date' WHEN (CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[4], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[4], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[4], '\r$', '')) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[5], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[5], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[5], '\r$', '')) AS DOUBLE) END) IS NULL OR (CASE WHEN regexp_matches(trim(regexp_replace(string_split(line, ',')[6], '\r$', '')), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(regexp_replace(string_split(line, ',')[6], '\r$', '')) AS DOUBLE)) THEN TRY_CAST(trim(regexp_replace(string_split(line, ',')[6], '\r$', '')) AS DOUBLE) END) IS NULL THEN 'bad_price' END AS reason FROM price_lines
