-- Hourly feed health: polls, timeouts, errors, empty and bad bodies, objects, repeated bodies.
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
SELECT date_trunc('hour', p.fetched_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (WHERE status IS NULL) AS timeouts,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS errors,
       count(*) FILTER (WHERE elems IS NOT NULL AND len(elems) = 0) AS empty,
       count(*) FILTER (WHERE status = 200 AND elems IS NULL) AS bad_bodies,
       coalesce(sum(n), 0) AS objects,
       count(*) FILTER (WHERE status = 200 AND body = prev_body) AS repeated_bodies
FROM (SELECT *, lag(body) OVER (ORDER BY poll_id) AS prev_body FROM p) p
LEFT JOIN (SELECT poll_id, count(*) AS n FROM x GROUP BY poll_id) c USING (poll_id)
GROUP BY ALL
