-- Boundary rows that cannot be used, with one reason.
SELECT name, priority, reason FROM (
    SELECT name, priority,
           CASE WHEN geojson IS NULL THEN 'missing'
                WHEN NOT json_valid(geojson) THEN 'not_json'
                WHEN json_type(geojson) <> 'OBJECT' OR coalesce(json_extract_string(geojson, '$.type'), '') NOT IN ('Polygon', 'MultiPolygon') THEN 'not_polygon'
                WHEN json_extract_string(geojson, '$.type') = 'Polygon'
                     AND NOT coalesce(list_bool_or([json_array_length(r) >= 3 FOR r IN json_extract(geojson, '$.coordinates[*]')]), false)
                     THEN 'no_rings'
                WHEN json_extract_string(geojson, '$.type') = 'MultiPolygon'
                     AND NOT coalesce(list_bool_or([json_array_length(r) >= 3 FOR r IN json_extract(geojson, '$.coordinates[*][*]')]), false)
                     THEN 'no_rings'
           END AS reason
    FROM regions)
WHERE reason IS NOT NULL
