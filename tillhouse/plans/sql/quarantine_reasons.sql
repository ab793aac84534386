-- uses: gate_outcomes
SELECT feed, failed_rules, count(*) AS row_count, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM (
    SELECT *, array_to_string(list_sort([r FOR r IN map_keys(fails) IF fails[r]]), ',') AS failed_rules
    FROM gate_outcomes
)
WHERE failed_rules != ''
GROUP BY ALL
