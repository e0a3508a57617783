-- uses: labelled
SELECT record_id, label,
       coalesce((COLUMNS('^(weekday|district|x|y|hour|month|year)$')
                   - avg(COLUMNS('^(weekday|district|x|y|hour|month|year)$')) OVER ())
               / nullif(stddev_pop(COLUMNS('^(weekday|district|x|y|hour|month|year)$')) OVER (), 0),
           0) AS "\1"
FROM labelled
