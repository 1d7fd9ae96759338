-- Readings of each rain poll's first interval matched to the same poll's stations.
WITH doc AS (
  SELECT poll_id, from_json(body, '{"metadata": {"stations": [{"id": "VARCHAR", "name": "VARCHAR", "location": {"latitude": "DOUBLE", "longitude": "DOUBLE"}}], "reading_unit": "VARCHAR"}, "items": [{"timestamp": "VARCHAR", "readings": [{"station_id": "VARCHAR", "value": "DOUBLE"}]}]}') AS d
  FROM rain_polls
), item AS (
  SELECT poll_id, d.metadata.stations AS stations, d.metadata.reading_unit AS unit, d.items[1] AS it FROM doc
), rd AS (
  SELECT poll_id, stations, unit, it.timestamp AS ts, unnest(it.readings) AS r FROM item
), st AS (
  SELECT poll_id, unit, ts, r, unnest(stations) AS s FROM rd
), rainfall AS (
  SELECT poll_id, r.station_id AS station_id, s.name AS name,
         s.location.latitude AS latitude, s.location.longitude AS longitude,
         TRY_STRPTIME(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S')
           - CASE WHEN ts LIKE '%Z' THEN INTERVAL 0 MINUTE
                  ELSE (CASE WHEN substr(ts, 20, 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(substr(ts, 21, 2) AS INTEGER) * INTERVAL 1 HOUR
                          + CAST(substr(ts, 24, 2) AS INTEGER) * INTERVAL 1 MINUTE) END
           + INTERVAL 8 HOUR AS datetime,
         unit, r.value AS rainfall_amount
  FROM st
  WHERE s.id = r.station_id
)
SELECT * FROM rainfall
