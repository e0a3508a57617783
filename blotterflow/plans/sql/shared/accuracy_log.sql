SELECT run_id, line_no, batch_size, is_valid, if(is_valid, numbers, NULL) AS numbers
FROM (
    SELECT DISTINCT *,
           [if(regexp_full_match(field, '[ \t\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r]*'),
               try_cast(trim(field, e' \t\r') AS DOUBLE), NULL)
            FOR field IN string_split(payload, ',')] AS numbers,
           len(numbers) = 4 AND len([n FOR n IN numbers IF n BETWEEN 0 AND 1]) = 4 AS is_valid
    FROM accuracy_lines
)
