-- The first 14 comma-separated fields of every price line.
SELECT file_path, line_no, string_split(line, ',')[1] AS f1, string_split(line, ',')[2] AS f2, string_split(line, ',')[3] AS f3, string_split(line, ',')[4] AS f4, string_split(line, ',')[5] AS f5, string_split(line, ',')[6] AS f6, string_split(line, ',')[7] AS f7, string_split(line, ',')[8] AS f8, string_split(line, ',')[9] AS f9, string_split(line, ',')[10] AS f10, string_split(line, ',')[11] AS f11, string_split(line, ',')[12] AS f12, string_split(line, ',')[13] AS f13, string_split(line, ',')[14] AS f14 FROM price_lines
