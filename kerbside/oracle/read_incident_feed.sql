-- One raw row per listed incident.
WITH items AS (
  SELECT poll_id, fetched_at, unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS i, body
  FROM incident_polls
  WHERE json_type(body, '$.value') = 'ARRAY'
)
SELECT poll_id, fetched_at, CAST(i AS INTEGER) AS src_pos,
       json_extract_string(body, '$.value[' || i || '].Type') AS type,
       CAST(json_extract(body, '$.value[' || i || '].Latitude') AS DOUBLE) AS latitude,
       CAST(json_extract(body, '$.value[' || i || '].Longitude') AS DOUBLE) AS longitude,
       json_extract_string(body, '$.value[' || i || '].Message') AS message
FROM items
