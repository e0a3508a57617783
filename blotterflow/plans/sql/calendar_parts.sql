-- uses: timed_records
SELECT record_id, occurred_ts, hour(occurred_ts)::INT AS hour, month(occurred_ts)::INT AS month,
       year(occurred_ts)::INT AS year
FROM timed_records
WHERE source = 'labelled'
