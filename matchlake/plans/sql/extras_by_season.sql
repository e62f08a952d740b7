-- Extras per season split by kind.
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
s AS (
  SELECT season,
         SUM(CASE WHEN regexp_full_match(wides, '[0-9]+') THEN TRY_CAST(wides AS BIGINT) END) AS wides,
         SUM(CASE WHEN regexp_full_match(noballs, '[0-9]+') THEN TRY_CAST(noballs AS BIGINT) END) AS noballs,
         SUM(CASE WHEN regexp_full_match(legbyes, '[0-9]+') THEN TRY_CAST(legbyes AS BIGINT) END) AS legbyes,
         SUM(CASE WHEN regexp_full_match(byes, '[0-9]+') THEN TRY_CAST(byes AS BIGINT) END) AS byes,
         SUM(CASE WHEN regexp_full_match(runs_extras, '[0-9]+') THEN TRY_CAST(runs_extras AS BIGINT) END) AS total_extras,
         COUNT(*) AS deliveries
  FROM u GROUP BY season)
SELECT season, wides, noballs, legbyes, byes, total_extras,
       total_extras - wides - noballs - legbyes - byes AS other_extras, deliveries
FROM s
