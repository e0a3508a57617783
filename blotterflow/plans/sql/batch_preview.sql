-- uses: timed_records
SELECT batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY record_id))::INT AS row_no,
       record_id,
       coalesce(c.code::VARCHAR, r.category) AS category,
       coalesce(w.code::VARCHAR, r.weekday) AS weekday,
       coalesce(d.code::VARCHAR, r.district) AS district,
       x, y, hour(occurred_ts)::INT AS hour, month(occurred_ts)::INT AS month,
       year(occurred_ts)::INT AS year
FROM timed_records r
LEFT JOIN vocabularies c ON c.vocabulary = 'category' AND c.term = r.category
LEFT JOIN vocabularies w ON w.vocabulary = 'weekday' AND w.term = r.weekday
LEFT JOIN vocabularies d ON d.vocabulary = 'district' AND d.term = r.district
WHERE source = 'labelled'
QUALIFY row_no <= 20
