-- Per file: tokens, stop words, emptied tokens, words and the stop share.
WITH stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words WHERE regexp_replace(word, '^\s+|\s+$', '', 'g') <> ''), toks AS (SELECT file_path, line_no, unnest(list_filter(regexp_split_to_array(text, '[, .\t\r\n()\[\]{}]+'), lambda t: t <> '')) AS token FROM corpus_lines), files AS (SELECT DISTINCT file_path FROM corpus_lines),
 t AS (SELECT file_path, count(*) AS tokens, count(*) FILTER (WHERE lower(regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) IN (SELECT word FROM stop)) AS stop,
   count(*) FILTER (WHERE lower(regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) NOT IN (SELECT word FROM stop) AND regexp_replace(token, '[[:punct:]]', '', 'g') = '') AS empty FROM toks GROUP BY file_path)
SELECT f.file_path, coalesce(tokens, 0) AS tokens, coalesce(stop, 0) AS stop, coalesce(empty, 0) AS empty,
 coalesce(tokens, 0) - coalesce(stop, 0) - coalesce(empty, 0) AS words,
 CASE WHEN coalesce(tokens, 0) > 0 THEN stop / tokens END AS stop_share FROM files f LEFT JOIN t USING (file_path)
