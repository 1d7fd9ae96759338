-- Longest runs of a car park's readings without a free lot, one reading per time.
WITH cars AS (
  SELECT carparkNo, date_trunc('second', fetched_at) AS datetime, poll_id, src_pos,
         TRY_CAST(trunc(TRY_CAST(lotsAvailable AS DOUBLE)) AS BIGINT) AS lots
  FROM lot_readings WHERE lotType = 'C'
), states AS (
  SELECT carparkNo, datetime, arg_max(lots, (poll_id, src_pos)) <= 0 AS is_full
  FROM cars WHERE carparkNo IS NOT NULL AND lots IS NOT NULL
  GROUP BY carparkNo, datetime
), runs AS (
  SELECT carparkNo, datetime, is_full,
         row_number() OVER (PARTITION BY carparkNo ORDER BY datetime)
           - row_number() OVER (PARTITION BY carparkNo, is_full ORDER BY datetime) AS run,
         min(CASE WHEN NOT is_full THEN datetime END) OVER (
           PARTITION BY carparkNo ORDER BY datetime
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS free_again
  FROM states
)
SELECT carparkNo, min(datetime) AS full_from, max(free_again) AS free_again, count(*) AS readings
FROM runs WHERE is_full
GROUP BY carparkNo, run
