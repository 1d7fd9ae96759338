-- Daily polls, records, repeated records and distinct codes per car park feed.
WITH records AS (
  SELECT 'availability' AS feed, poll_id, src_pos, fetched_at, carparkNo AS code FROM lot_readings
  UNION ALL
  SELECT 'tariffs', poll_id, src_pos, fetched_at, ppCode FROM tariff_rows
  UNION ALL
  SELECT 'season', poll_id, src_pos, fetched_at, ppCode FROM season_rows
)
SELECT feed, CAST(fetched_at AS DATE) AS date,
       COUNT(DISTINCT poll_id) AS polls,
       COUNT(*) AS records,
       COUNT(*) - COUNT(DISTINCT (poll_id, src_pos)) AS repeated_rows,
       COUNT(DISTINCT code) AS codes
FROM records
GROUP BY 1, 2
