-- Per file and overall: lines, word occurrences and distinct words.
WITH stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words WHERE regexp_replace(word, '^\s+|\s+$', '', 'g') <> ''), toks AS (SELECT file_path, line_no, unnest(list_filter(regexp_split_to_array(text, '[, .\t\r\n()\[\]{}]+'), lambda t: t <> '')) AS token FROM corpus_lines),
 words AS (SELECT file_path, line_no, lower(regexp_replace(token, '[[:punct:]]', '', 'g')) AS word FROM toks WHERE lower(regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) NOT IN (SELECT word FROM stop) AND regexp_replace(token, '[[:punct:]]', '', 'g') <> '')
, lc AS (SELECT file_path, count(*) AS lines FROM corpus_lines GROUP BY file_path)
, wc AS (SELECT file_path, count(*) AS words, count(DISTINCT word) AS distinct_words FROM words GROUP BY file_path)
SELECT lc.file_path, lines, coalesce(words, 0) AS words, coalesce(distinct_words, 0) AS distinct_words FROM lc LEFT JOIN wc USING (file_path)
UNION ALL SELECT NULL, (SELECT count(*) FROM corpus_lines), (SELECT count(*) FROM words), (SELECT count(DISTINCT word) FROM words)
