-- Usable car readings with the capacity of their car park's first located tariff row.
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
), tariffs AS (
  SELECT fetched_at, src_pos, ppCode AS carparkNo, ppName AS carparkName, vehCat, startTime, endTime,
         (CASE WHEN weekdayRate IS NULL THEN NULL WHEN trim(replace(weekdayRate, '$', '')) = '' THEN 0.0 ELSE (CASE WHEN isnan(TRY_CAST(trim(replace(weekdayRate, '$', '')) AS DOUBLE)) OR isinf(TRY_CAST(trim(replace(weekdayRate, '$', '')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(replace(weekdayRate, '$', '')) AS DOUBLE) END) END) AS weekdayRate, weekdayMin,
         (CASE WHEN satdayRate IS NULL THEN NULL WHEN trim(replace(satdayRate, '$', '')) = '' THEN 0.0 ELSE (CASE WHEN isnan(TRY_CAST(trim(replace(satdayRate, '$', '')) AS DOUBLE)) OR isinf(TRY_CAST(trim(replace(satdayRate, '$', '')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(replace(satdayRate, '$', '')) AS DOUBLE) END) END) AS satdayRate, satdayMin,
         (CASE WHEN sunPHRate IS NULL THEN NULL WHEN trim(replace(sunPHRate, '$', '')) = '' THEN 0.0 ELSE (CASE WHEN isnan(TRY_CAST(trim(replace(sunPHRate, '$', '')) AS DOUBLE)) OR isinf(TRY_CAST(trim(replace(sunPHRate, '$', '')) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim(replace(sunPHRate, '$', '')) AS DOUBLE) END) END) AS sunPHRate,
         COALESCE(TRY_CAST(trunc((CASE WHEN isnan(TRY_CAST(parkCapacity AS DOUBLE)) OR isinf(TRY_CAST(parkCapacity AS DOUBLE)) THEN NULL ELSE TRY_CAST(parkCapacity AS DOUBLE) END)) AS BIGINT), 0) AS parkCapacity,
         string_split(geometries[1].coordinates, ',') AS parts
  FROM tariff_rows WHERE vehCat = 'Car'
), tariffs_xy AS (
  SELECT *, CASE WHEN len(parts) = 2 THEN (CASE WHEN isnan(TRY_CAST(parts[1] AS DOUBLE)) OR isinf(TRY_CAST(parts[1] AS DOUBLE)) THEN NULL ELSE TRY_CAST(parts[1] AS DOUBLE) END) END AS gx,
            CASE WHEN len(parts) = 2 THEN (CASE WHEN isnan(TRY_CAST(parts[2] AS DOUBLE)) OR isinf(TRY_CAST(parts[2] AS DOUBLE)) THEN NULL ELSE TRY_CAST(parts[2] AS DOUBLE) END) END AS gy
  FROM tariffs
), located AS (
  SELECT * FROM tariffs_xy WHERE gx IS NOT NULL AND gy IS NOT NULL
), capacity AS (
  SELECT carparkNo, arg_min(parkCapacity, (fetched_at, src_pos)) AS total_lots
  FROM located WHERE carparkNo IS NOT NULL GROUP BY carparkNo
)
SELECT r.poll_id, r.src_pos, r.carparkNo, r.datetime, r.lotsAvailable, c.total_lots
FROM readings r JOIN capacity c ON r.carparkNo = c.carparkNo
