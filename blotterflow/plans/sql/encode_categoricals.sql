SELECT record_id,
       coalesce(c.code::VARCHAR, r.category) AS category,
       coalesce(d.code::VARCHAR, r.district) AS district,
       coalesce(w.code::VARCHAR, r.weekday) AS weekday,
       (list_count([r.category, r.district, r.weekday])
           - list_count([c.code, d.code, w.code]))::INT AS n_unknown
FROM labelled_records r
LEFT JOIN vocabularies c ON c.vocabulary = 'category' AND c.term = r.category
LEFT JOIN vocabularies d ON d.vocabulary = 'district' AND d.term = r.district
LEFT JOIN vocabularies w ON w.vocabulary = 'weekday' AND w.term = r.weekday
