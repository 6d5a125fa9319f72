WITH readings AS (
    SELECT DISTINCT record_no,
           CASE WHEN sold_at IS NULL THEN 'missing'
                WHEN value IS NOT NULL THEN 'iso'
                WHEN regexp_full_match(sold_at, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d') THEN 'us'
                WHEN regexp_full_match(sold_at, '\d\d\.\d\d\.\d{4} \d\d:\d\d') THEN 'dotted'
                WHEN regexp_full_match(sold_at, '\d{8}') THEN 'compact'
           END AS shape,
           CASE shape WHEN 'iso' THEN value
                      WHEN 'us' THEN try_strptime(sold_at, '%m/%d/%Y %H:%M:%S')
                      WHEN 'dotted' THEN try_strptime(sold_at, '%d.%m.%Y %H:%M')
                      WHEN 'compact' THEN try_strptime(sold_at, '%Y%m%d')
           END AS moment,
           year(moment) BETWEEN 1678 AND 2261 AS readable
    FROM raw_transactions LEFT JOIN times ON text = sold_at
)
SELECT record_no, if(readable OR shape = 'missing', shape, 'invalid') AS layout,
       if(readable, moment, NULL) AS sold_at
FROM readings
