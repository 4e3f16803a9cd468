-- Files and lines of every word, case folded.
WITH stop AS (
  SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words
), tokens AS (
  SELECT file_path, line_no, unnest(regexp_split_to_array(text, '[, .\t\r\n()\[\]{}]+')) AS token FROM corpus_lines
), words AS (
  SELECT file_path, line_no, lower(regexp_replace(token, '[[:punct:]]', '', 'g')) AS word FROM tokens
  WHERE lower(regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) NOT IN (SELECT word FROM stop)
)
SELECT word, file_path, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS line_nos
FROM words WHERE word <> '' GROUP BY word, file_path
