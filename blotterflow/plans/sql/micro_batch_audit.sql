-- uses: checked
SELECT source, time_bucket(INTERVAL 3 SECOND, received_at) AS interval_start,
       count(*) AS n_lines, count(*) FILTER (envelope IS NULL) AS n_broken,
       coalesce(sum(records), 0)::BIGINT AS n_records,
       coalesce(sum(usable_records), 0)::BIGINT AS n_usable, n_usable = 0 AS is_skipped
FROM lines
LEFT JOIN (
    SELECT source, line_id, count(*) AS records, count(*) FILTER (reason IS NULL) AS usable_records
    FROM checked
    GROUP BY ALL
) USING (source, line_id)
GROUP BY source, interval_start
