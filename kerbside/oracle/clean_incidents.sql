-- Incidents with the start time parsed from '(d/m)HH:MM text' in the year of the fetch.
WITH items AS (
  SELECT poll_id, fetched_at, unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS i, body
  FROM incident_polls
  WHERE json_type(body, '$.value') = 'ARRAY'
), raw AS (
  SELECT poll_id, fetched_at,
         json_extract_string(body, '$.value[' || i || '].Type') AS type,
         CAST(json_extract(body, '$.value[' || i || '].Latitude') AS DOUBLE) AS latitude,
         CAST(json_extract(body, '$.value[' || i || '].Longitude') AS DOUBLE) AS longitude,
         json_extract_string(body, '$.value[' || i || '].Message') AS message
  FROM items
), parsed AS (
  SELECT *, regexp_matches(message, '^\((\d+)/(\d+)\)(\d{2}):(\d{2}) (.+)$', 's') AS ok,
         TRY_CAST(regexp_extract(message, '^\((\d+)/(\d+)\)(\d{2}):(\d{2}) ', 1) AS INTEGER) AS d,
         TRY_CAST(regexp_extract(message, '^\((\d+)/(\d+)\)(\d{2}):(\d{2}) ', 2) AS INTEGER) AS m,
         TRY_CAST(regexp_extract(message, '^\((\d+)/(\d+)\)(\d{2}):(\d{2}) ', 3) AS INTEGER) AS hh,
         TRY_CAST(regexp_extract(message, '^\((\d+)/(\d+)\)(\d{2}):(\d{2}) ', 4) AS INTEGER) AS mi
  FROM raw
)
SELECT poll_id, type, latitude, longitude,
       CASE WHEN ok AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59
            THEN TRY_CAST(TRY_STRPTIME(printf('%04d-%02d-%02d %02d:%02d', year(fetched_at), m, d, hh, mi),
                                       '%Y-%m-%d %H:%M') AS TIMESTAMP) END AS incident_time,
       CASE WHEN ok THEN regexp_extract(message, '^\((\d+)/(\d+)\)(\d{2}):(\d{2}) (.+)$', 5, 's')
            ELSE message END AS incident_description
FROM parsed
