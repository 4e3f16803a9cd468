-- The 100 most frequent words, ranked by count then word.
WITH stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words WHERE regexp_replace(word, '^\s+|\s+$', '', 'g') <> ''), toks AS (SELECT file_path, line_no, unnest(list_filter(regexp_split_to_array(text, '[, .\t\r\n()\[\]{}]+'), lambda t: t <> '')) AS token FROM corpus_lines),
 words AS (SELECT file_path, line_no, lower(regexp_replace(token, '[[:punct:]]', '', 'g')) AS word FROM toks WHERE lower(regexp_replace(token, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) NOT IN (SELECT word FROM stop) AND regexp_replace(token, '[[:punct:]]', '', 'g') <> '')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word, count(*) AS count FROM words GROUP BY word QUALIFY rank <= 100
