-- uses: feed_formats, gate_verdicts
SELECT feed, format, count(is_quarantined) AS raw_rows,
       count(*) FILTER (NOT is_quarantined) AS valid_rows,
       count(*) FILTER (is_quarantined) AS quarantined_rows
FROM feed_formats LEFT JOIN gate_verdicts USING (feed)
GROUP BY feed, format
