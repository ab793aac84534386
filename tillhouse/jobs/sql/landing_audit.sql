-- uses: archived_records
SELECT batch_no, feed, format,
       (SELECT count(*) FROM archived_records records
        WHERE records.feed = feeds.feed AND records.batch_no <= deliveries.batch_no) AS row_count
FROM (SELECT DISTINCT batch_no FROM landing_lines) deliveries, feed_formats feeds
