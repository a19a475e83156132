-- One row: the latest count of every city as an ordered list (NULL city first), and its length.
WITH l AS (
    SELECT timezone('UTC', "timestamp") AS "timestamp",
           CASE WHEN json_valid("value") AND json_type("value") = 'OBJECT' THEN "value" END AS o
    FROM landed_aggregates
), u AS (
    SELECT "timestamp",
           CASE WHEN json_type(o, '$.city') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.city') END AS city,
           CASE WHEN json_type(o, '$.window_start') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(o, '$.window_start') END AS window_start,
           CASE WHEN json_type(o, '$.ratings_per_minute') NOT IN ('OBJECT', 'ARRAY', 'NULL')
                THEN TRY_CAST(trim(json_extract_string(o, '$.ratings_per_minute')) AS BIGINT) END AS rpm
    FROM l
), latest AS (
    SELECT city, rpm, "timestamp" FROM (
        SELECT *, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, window_start DESC NULLS LAST,
                                                              rpm DESC NULLS LAST) AS rn FROM u) WHERE rn = 1
)
SELECT coalesce(list({'city': city, 'ratings_per_minute': rpm, 'timestamp': "timestamp"} ORDER BY city NULLS FIRST), [])
           AS cities,
       count(*) AS count
FROM latest
