-- One row per ledgered file; bare digit stems stand for '<digits>.json'.
SELECT CASE WHEN regexp_full_match(file_name, '[0-9]+') THEN file_name || '.json' ELSE file_name END AS file_name,
       MIN(TRY_STRPTIME(process_time, '%Y-%m-%d %H:%M:%S')) AS first_processed,
       MAX(TRY_STRPTIME(process_time, '%Y-%m-%d %H:%M:%S')) AS last_processed,
       COUNT(*) AS entries
FROM ingest_ledger GROUP BY 1
