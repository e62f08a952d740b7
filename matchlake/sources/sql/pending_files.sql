-- Landed match files not covered by the ledger (by full name or stem), in processing order.
WITH names AS (
  SELECT file_name, MAX(modified_at) AS modified_at, COUNT(*) AS landings FROM match_files
  WHERE file_name LIKE '%.json' GROUP BY file_name),
p AS (
  SELECT n.*, CASE WHEN regexp_full_match(left(file_name, length(file_name) - 5), '[0-9]+')
                   THEN TRY_CAST(left(file_name, length(file_name) - 5) AS BIGINT) END AS file_id
  FROM names n
  WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger)
    AND left(file_name, length(file_name) - 5) NOT IN (SELECT file_name FROM ingest_ledger))
SELECT file_name, file_id, modified_at, landings,
       row_number() OVER (ORDER BY file_id NULLS LAST, file_name)::INTEGER AS position
FROM p
