-- uses: feed_formats
-- Every record of the archived files: as a JSON document if it is one, and as a list of CSV fields.
SELECT feed, batch_no, file_path,
       CASE WHEN json_valid(line_text) THEN line_text END::json AS document,
       [
           nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
       ] AS fields
FROM landing_lines JOIN feed_formats USING (feed)
WHERE trim(line_text, ' ') != '' AND NOT (format = 'csv' AND line_no = 1)
