-- Landed availability records with their sorted validation problems.
WITH x AS (
  SELECT poll_id, src_pos, carparkNo, lotType, lotsAvailable,
         string_split(geometries[1].coordinates, ',') AS parts
  FROM lot_readings
), y AS (
  SELECT *, CASE WHEN len(parts) = 2 THEN (CASE WHEN isnan(TRY_CAST(parts[1] AS DOUBLE)) OR isinf(TRY_CAST(parts[1] AS DOUBLE)) THEN NULL ELSE TRY_CAST(parts[1] AS DOUBLE) END) END AS gx,
            CASE WHEN len(parts) = 2 THEN (CASE WHEN isnan(TRY_CAST(parts[2] AS DOUBLE)) OR isinf(TRY_CAST(parts[2] AS DOUBLE)) THEN NULL ELSE TRY_CAST(parts[2] AS DOUBLE) END) END AS gy
  FROM x
), r AS (
  SELECT poll_id, src_pos, carparkNo,
         list_filter([CASE WHEN (CASE WHEN isnan(TRY_CAST(lotsAvailable AS DOUBLE)) OR isinf(TRY_CAST(lotsAvailable AS DOUBLE)) THEN NULL ELSE TRY_CAST(lotsAvailable AS DOUBLE) END) IS NULL THEN 'bad_lots' END,
                      CASE WHEN gx IS NULL OR gy IS NULL THEN 'bad_point' END,
                      CASE WHEN carparkNo IS NULL THEN 'no_code' END,
                      CASE WHEN lotType IS NULL THEN 'no_lot_type' END], lambda e: e IS NOT NULL) AS reasons
  FROM y
)
SELECT * FROM r WHERE len(reasons) > 0
