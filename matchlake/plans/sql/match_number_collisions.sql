-- Match numbers shared by more than one source file.
SELECT CAST(match_number AS INTEGER) AS match_number, COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT season) AS seasons, COUNT(*) AS "rows"
FROM delivery_rows
WHERE regexp_full_match(match_number, '[0-9]{1,9}')
GROUP BY 1 HAVING COUNT(DISTINCT source_file) > 1
