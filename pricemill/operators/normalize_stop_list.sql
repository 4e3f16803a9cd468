-- The stop list trimmed, lower-cased and distinct.
WITH stop AS (SELECT DISTINCT lower(regexp_replace(word, '^\s+|\s+$', '', 'g')) AS word FROM stop_words WHERE regexp_replace(word, '^\s+|\s+$', '', 'g') <> '') SELECT word FROM stop
