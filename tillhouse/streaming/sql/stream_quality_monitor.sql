-- uses: gate_verdicts
SELECT feed, batch_no,
       count(*) AS raw_rows,
       count(*) FILTER (is_quarantined) AS quarantined_rows,
       quarantined_rows / raw_rows AS quarantine_rate,
       quarantined_rows * 100 > raw_rows * 2 AS alert
FROM gate_verdicts
GROUP BY feed, batch_no
