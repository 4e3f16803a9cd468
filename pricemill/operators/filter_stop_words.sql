-- Tokens that are not stop words.
WITH stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words WHERE regexp_replace(word, '^\s+|\s+$', '', 'g') <> ''), toks AS (SELECT file_path, line_no, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS token FROM (SELECT file_path, line_no, list_filter(regexp_split_to_array(text, '[, .\t\r\n()\[\]{}]+'), lambda t: t <> '') AS l FROM corpus_lines))
SELECT file_path, line_no, pos, token FROM toks WHERE lower(regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) NOT IN (SELECT word FROM stop)
