-- uses: timed_records
SELECT source, row_number() OVER () AS row_id, record_id, line_id, record_no, id, batch_id,
       c.code AS label, w.code::DOUBLE AS weekday, d.code::DOUBLE AS district, x, y,
       hour(occurred_ts)::DOUBLE AS hour, month(occurred_ts)::DOUBLE AS month,
       year(occurred_ts)::DOUBLE AS year,
       CASE WHEN NOT coalesce(is_well_formed, false) THEN 'malformed_record'
            WHEN occurred_ts IS NULL THEN 'bad_time'
            WHEN c.code IS NULL AND source IN ('labelled', 'train') THEN 'bad_category'
            WHEN w.code IS NULL THEN 'bad_weekday'
            WHEN d.code IS NULL THEN 'bad_district'
            WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'bad_coordinates'
       END AS reason
FROM timed_records r
LEFT JOIN vocabularies c ON c.vocabulary = 'category' AND c.term = r.category
LEFT JOIN vocabularies w ON w.vocabulary = 'weekday' AND w.term = r.weekday
LEFT JOIN vocabularies d ON d.vocabulary = 'district' AND d.term = r.district
