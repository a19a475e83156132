-- One typed row per JSON-object element of every body that is a JSON array.
WITH p AS (
    SELECT poll_id, timezone('UTC', fetched_at) AS fetched_at, status, body,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elems
    FROM feed_polls
), e AS (
    SELECT poll_id, fetched_at, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS elem_index, unnest(elems) AS el
    FROM p WHERE elems IS NOT NULL
), x AS (
    SELECT poll_id, elem_index, fetched_at,
           json_extract_string(el, '$.movieId') AS movieId, json_extract_string(el, '$.rating') AS rating,
           json_extract_string(el, '$.datetime') AS datetime,
           CASE WHEN json_type(el, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(el, '$.longitude') AS DOUBLE) END AS longitude,
           CASE WHEN json_type(el, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN CAST(json_extract(el, '$.latitude') AS DOUBLE) END AS latitude,
           CAST(el AS VARCHAR) AS element
    FROM e WHERE json_type(el) = 'OBJECT'
)
SELECT poll_id, elem_index, fetched_at, movieId, rating, datetime, longitude, latitude, element FROM x
