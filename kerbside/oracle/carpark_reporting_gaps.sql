-- Longest silence between two consecutive reading times of each car park.
WITH cars AS (
  SELECT carparkNo, date_trunc('second', fetched_at) AS datetime
  FROM lot_readings WHERE lotType = 'C' AND carparkNo IS NOT NULL
), times AS (
  SELECT DISTINCT carparkNo, datetime FROM cars WHERE datetime IS NOT NULL
), gaps AS (
  SELECT carparkNo, datetime AS start,
         date_diff('second', datetime, lead(datetime) OVER (PARTITION BY carparkNo ORDER BY datetime)) AS gap
  FROM times
), longest AS (
  SELECT carparkNo, max(gap) AS longest_gap_s FROM gaps GROUP BY carparkNo
)
SELECT c.carparkNo, count(*) AS readings, min(c.datetime) AS first_seen, max(c.datetime) AS last_seen,
       any_value(l.longest_gap_s) AS longest_gap_s,
       (SELECT min(g.start) FROM gaps g WHERE g.carparkNo = c.carparkNo AND g.gap = any_value(l.longest_gap_s)) AS gap_start
FROM cars c JOIN longest l ON l.carparkNo = c.carparkNo
WHERE c.datetime IS NOT NULL
GROUP BY c.carparkNo
