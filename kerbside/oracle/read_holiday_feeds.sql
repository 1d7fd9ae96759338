-- One raw row per holiday record of every dataset file; the date field in any letter case.
WITH recs AS (
  SELECT poll_id, dataset_id, unnest(range(CAST(json_array_length(body, '$.result.records') AS BIGINT))) AS i, body
  FROM holiday_files
  WHERE json_type(body, '$.result.records') = 'ARRAY'
), rec AS (
  SELECT poll_id, dataset_id, i, json_extract(body, '$.result.records[' || i || ']') AS r FROM recs
)
SELECT poll_id, dataset_id, CAST(i AS INTEGER) AS src_pos,
       TRY_CAST(json_extract_string(r, '$._id') AS BIGINT) AS record_id,
       COALESCE(json_extract_string(r, '$.date'), json_extract_string(r, '$.Date'),
                json_extract_string(r, '$.DATE')) AS date_text,
       json_extract_string(r, '$.holiday') AS holiday
FROM rec
