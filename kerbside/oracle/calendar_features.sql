-- Hour, weekday (Monday 0) and weekend flag of usable car readings.
WITH cars AS (
  SELECT poll_id, src_pos, carparkNo, date_trunc('second', fetched_at) AS datetime,
         TRY_CAST(trunc((CASE WHEN isnan(TRY_CAST(lotsAvailable AS DOUBLE)) OR isinf(TRY_CAST(lotsAvailable AS DOUBLE)) THEN NULL ELSE TRY_CAST(lotsAvailable AS DOUBLE) END)) AS BIGINT) AS lotsAvailable,
         string_split(geometries[1].coordinates, ',') AS parts
  FROM lot_readings WHERE lotType = 'C'
), cars_xy AS (
  SELECT *, CASE WHEN len(parts) = 2 THEN (CASE WHEN isnan(TRY_CAST(parts[1] AS DOUBLE)) OR isinf(TRY_CAST(parts[1] AS DOUBLE)) THEN NULL ELSE TRY_CAST(parts[1] AS DOUBLE) END) END AS gx,
            CASE WHEN len(parts) = 2 THEN (CASE WHEN isnan(TRY_CAST(parts[2] AS DOUBLE)) OR isinf(TRY_CAST(parts[2] AS DOUBLE)) THEN NULL ELSE TRY_CAST(parts[2] AS DOUBLE) END) END AS gy
  FROM cars
), readings AS (
  SELECT poll_id, src_pos, carparkNo, datetime, lotsAvailable FROM cars_xy
  WHERE gx IS NOT NULL AND gy IS NOT NULL AND lotsAvailable IS NOT NULL AND datetime IS NOT NULL
)
SELECT poll_id, src_pos, carparkNo, datetime, hour(datetime) AS hour_of_day, isodow(datetime) - 1 AS day_of_week,
       isodow(datetime) >= 6 AS is_weekend
FROM readings
