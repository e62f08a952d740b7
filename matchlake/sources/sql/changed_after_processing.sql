-- Ledgered files with a landing later than their last processing time.
WITH e AS (
  SELECT CASE WHEN regexp_full_match(file_name, '[0-9]+') THEN file_name || '.json' ELSE file_name END AS file_name,
         MAX(TRY_STRPTIME(process_time, '%Y-%m-%d %H:%M:%S')) AS last_processed
  FROM ingest_ledger GROUP BY 1),
m AS (SELECT file_name, COUNT(DISTINCT content) AS versions, MAX(modified_at) AS latest_modified_at
      FROM match_files GROUP BY file_name)
SELECT m.file_name, versions, latest_modified_at, last_processed
FROM m JOIN e ON e.file_name = m.file_name
WHERE latest_modified_at > last_processed
