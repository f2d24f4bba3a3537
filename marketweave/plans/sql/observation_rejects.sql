SELECT series_id, date, value, fetched_at,
       CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                 OR TRY_CAST(date AS DATE) IS NULL THEN 'bad_date'
            WHEN value IS NULL
                 OR NOT regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 THEN 'bad_value' END AS reason
FROM series_observations
WHERE reason IS NOT NULL
