-- All holiday records, dated where the text is a valid ISO date.
WITH recs AS (
  SELECT dataset_id, unnest(range(CAST(json_array_length(body, '$.result.records') AS BIGINT))) AS i, body
  FROM holiday_files
  WHERE json_type(body, '$.result.records') = 'ARRAY'
), rec AS (
  SELECT dataset_id, json_extract(body, '$.result.records[' || i || ']') AS r FROM recs
), raw AS (
  SELECT dataset_id,
         COALESCE(json_extract_string(r, '$.date'), json_extract_string(r, '$.Date'),
                  json_extract_string(r, '$.DATE')) AS date_text,
         json_extract_string(r, '$.holiday') AS holiday
  FROM rec
)
SELECT dataset_id,
       CASE WHEN regexp_matches(date_text, '^\d{4}-\d{2}-\d{2}$')
            THEN CAST(TRY_STRPTIME(date_text, '%Y-%m-%d') AS DATE) END AS date,
       holiday
FROM raw
ORDER BY date DESC NULLS LAST
