-- Legal balls, runs conceded and economy per season and bowler ('' and text read as 0).
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
r AS (
  SELECT season, bowler,
         COALESCE(CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END, 0) AS rb,
         COALESCE(CASE WHEN regexp_full_match(wides, '[0-9]+') THEN TRY_CAST(wides AS BIGINT) END, 0) AS wd,
         COALESCE(CASE WHEN regexp_full_match(noballs, '[0-9]+') THEN TRY_CAST(noballs AS BIGINT) END, 0) AS nb
  FROM u),
s AS (SELECT season, bowler, COUNT(*) FILTER (WHERE wd = 0 AND nb = 0) AS balls, SUM(rb + wd + nb) AS runs_conceded
      FROM r GROUP BY season, bowler)
SELECT season, bowler, balls, runs_conceded, CASE WHEN balls > 0 THEN 6.0 * runs_conceded / balls END AS economy FROM s
