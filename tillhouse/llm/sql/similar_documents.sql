WITH RECURSIVE
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT node, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS MATERIALIZED (
    SELECT DISTINCT node, concat_ws(' ', word, lead(word, 1) OVER later, lead(word, 2) OVER later) AS shingle
    FROM placed
    WINDOW later AS (PARTITION BY node ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS MATERIALIZED (
    SELECT node, doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (node) GROUP BY ALL),
common AS (
    SELECT a.node AS a, b.node AS b, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.node <> b.node GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE 100 * overlap >= 90 * (x.size + y.size - overlap)),
reached(node, other) AS (
    SELECT node, node FROM sizes UNION SELECT node, b FROM reached JOIN links ON a = other)
SELECT doc_id, size AS n_shingles,
       (SELECT min(far.doc_id) FROM reached JOIN sizes far ON far.node = other WHERE reached.node = sizes.node) AS component_id,
       (SELECT count(*) FROM links WHERE a = sizes.node) AS n_links
FROM sizes
