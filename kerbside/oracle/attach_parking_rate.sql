-- Hourly rate of the first matching tariff band with a usable rate, per usable reading.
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
), bands_raw AS (
  SELECT carparkNo, min((fetched_at, src_pos)) AS rk, startTime, endTime, weekdayRate, weekdayMin, satdayRate, satdayMin
  FROM tariffs_xy WHERE carparkNo IS NOT NULL
  GROUP BY carparkNo, carparkName, vehCat, startTime, endTime, weekdayRate, weekdayMin, satdayRate, satdayMin,
           sunPHRate, parkCapacity, gx, gy
), bands AS (
  SELECT carparkNo, rk, (CASE WHEN regexp_matches(startTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$') AND CAST(regexp_extract(startTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(startTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 2) AS INTEGER) BETWEEN 0 AND 59 THEN (CAST(regexp_extract(startTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 1) AS INTEGER) % 12 + CASE WHEN upper(regexp_extract(startTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 3)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(startTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 2) AS INTEGER) * 60 END) AS start_sec, (CASE WHEN regexp_matches(endTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$') AND CAST(regexp_extract(endTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 1) AS INTEGER) BETWEEN 1 AND 12 AND CAST(regexp_extract(endTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 2) AS INTEGER) BETWEEN 0 AND 59 THEN (CAST(regexp_extract(endTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 1) AS INTEGER) % 12 + CASE WHEN upper(regexp_extract(endTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 3)) = 'PM' THEN 12 ELSE 0 END) * 3600 + CAST(regexp_extract(endTime, '^(\d{1,2})[.:](\d{2}) ([AaPp][Mm])$', 2) AS INTEGER) * 60 END) AS end_sec,
         CASE WHEN weekdayRate IS NOT NULL AND (CASE WHEN regexp_matches(split_part(trim(weekdayMin), ' ', 1), '^[0-9]+$') THEN TRY_CAST(split_part(trim(weekdayMin), ' ', 1) AS INTEGER) END) <> 0 THEN weekdayRate * 60.0 / (CASE WHEN regexp_matches(split_part(trim(weekdayMin), ' ', 1), '^[0-9]+$') THEN TRY_CAST(split_part(trim(weekdayMin), ' ', 1) AS INTEGER) END) END AS wk,
         CASE WHEN satdayRate IS NOT NULL AND (CASE WHEN regexp_matches(split_part(trim(satdayMin), ' ', 1), '^[0-9]+$') THEN TRY_CAST(split_part(trim(satdayMin), ' ', 1) AS INTEGER) END) <> 0 THEN satdayRate * 60.0 / (CASE WHEN regexp_matches(split_part(trim(satdayMin), ' ', 1), '^[0-9]+$') THEN TRY_CAST(split_part(trim(satdayMin), ' ', 1) AS INTEGER) END) END AS sat
  FROM bands_raw
), moments AS (
  SELECT DISTINCT carparkNo, datetime FROM readings
), matched AS (
  SELECT m.carparkNo, m.datetime,
         arg_min(CASE WHEN isodow(m.datetime) >= 6 THEN b.sat ELSE b.wk END, b.rk) AS parking_rate
  FROM moments m JOIN bands b ON m.carparkNo = b.carparkNo
  WHERE (CASE WHEN isodow(m.datetime) >= 6 THEN b.sat ELSE b.wk END) IS NOT NULL
    AND ((b.start_sec < b.end_sec AND hour(m.datetime) * 3600 + minute(m.datetime) * 60 + second(m.datetime) >= b.start_sec
          AND hour(m.datetime) * 3600 + minute(m.datetime) * 60 + second(m.datetime) < b.end_sec)
      OR (b.start_sec > b.end_sec AND (hour(m.datetime) * 3600 + minute(m.datetime) * 60 + second(m.datetime) >= b.start_sec
          OR hour(m.datetime) * 3600 + minute(m.datetime) * 60 + second(m.datetime) < b.end_sec)))
  GROUP BY m.carparkNo, m.datetime
)
SELECT r.poll_id, r.src_pos, r.carparkNo, r.datetime, m.parking_rate
FROM readings r LEFT JOIN matched m ON r.carparkNo = m.carparkNo AND r.datetime = m.datetime
