-- Punctuation-free tokens, lower-cased.
WITH toks AS (SELECT file_path, line_no, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS token FROM (SELECT file_path, line_no, list_filter(regexp_split_to_array(text, '[, .\t\r\n()\[\]{}]+'), lambda t: t <> '') AS l FROM corpus_lines))
SELECT file_path, line_no, pos, lower(regexp_replace(token, '[[:punct:]]', '', 'g')) AS word FROM toks WHERE regexp_replace(token, '[[:punct:]]', '', 'g') <> ''
