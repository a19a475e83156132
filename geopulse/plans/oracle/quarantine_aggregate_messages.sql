-- Changelog records that are malformed or whose key disagrees with their value, with every reason sorted.
WITH m AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode("key") AS k, "value" AS b,
           decode("value") AS v FROM aggregate_messages
), d AS (
    SELECT *, o IS NOT NULL AS obj,
           json_extract_string(o, '$.window_start') AS ws, json_extract_string(o, '$.window_end') AS we,
           json_extract_string(o, '$.city') AS city,
           CASE WHEN json_type(o, '$.ratings_per_minute') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(o, '$.ratings_per_minute') AS BIGINT) END AS rpm
    FROM (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m)
), t AS (
    SELECT *,
           CASE WHEN regexp_full_match(ws, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(ws AS TIMESTAMPTZ)) END AS s,
           CASE WHEN regexp_full_match(we, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN timezone('UTC', TRY_CAST(we AS TIMESTAMPTZ)) END AS e
    FROM d
), c AS (
    SELECT "partition", "offset", ts, list_sort(list_filter([
        CASE WHEN b IS NULL THEN 'null_value' END,
        CASE WHEN b IS NOT NULL AND NOT obj THEN 'not_object' END,
        CASE WHEN obj AND city IS NULL THEN 'no_city' END,
        CASE WHEN obj AND (rpm IS NULL OR rpm < 0) THEN 'bad_count' END,
        CASE WHEN obj AND (s IS NULL OR e IS NULL OR e <> s + INTERVAL 1 MINUTE) THEN 'bad_window' END,
        CASE WHEN obj AND s IS NOT NULL AND k <> concat_ws('|', city, strftime(s, '%Y-%m-%d %H:%M:%S')) THEN 'key_mismatch' END
    ], lambda x: x IS NOT NULL)) AS reasons FROM t
)
SELECT "partition", "offset", ts AS "timestamp", reasons FROM c WHERE len(reasons) > 0
