-- For tables in which doc_id is a key.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents),
windows AS (
    SELECT *, line || chr(10) || lead(line, 1) OVER later || chr(10) || lead(line, 2) OVER later AS content
    FROM lines WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT *, coalesce(regexp_matches(content, '[^\x20\x09-\x0D]'), false)
              AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS is_later
    FROM windows),
covered AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS goes FROM repeats),
edged AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text,
       count(line) AS n_lines, count(*) FILTER (goes) AS n_removed_lines, (count(*) FILTER (opens))::INTEGER AS n_spans
FROM documents LEFT JOIN edged USING (doc_id)
GROUP BY doc_id
