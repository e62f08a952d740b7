-- Corrected match report: identical rows once, one row per source file.
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
r AS (
  SELECT source_file, season, player_out,
         CASE WHEN regexp_full_match(match_number, '[0-9]+') THEN TRY_CAST(match_number AS INTEGER) END AS mn,
         CASE WHEN regexp_full_match(runs_total, '[0-9]+') THEN TRY_CAST(runs_total AS BIGINT) END AS rt,
         CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END AS rb,
         CASE WHEN regexp_full_match("over", '[0-9]+') THEN TRY_CAST("over" AS INTEGER)
              WHEN regexp_full_match("over", '[0-9]+\.0?') THEN TRY_CAST(regexp_extract("over", '^([0-9]+)', 1) AS INTEGER) + 20 END AS o,
         CASE WHEN regexp_full_match(ballno, '[0-9]+') THEN TRY_CAST(ballno AS INTEGER) END AS b,
         "over" || '.' || ballno || ':' || runs_total AS t
  FROM u)
SELECT source_file, MIN(mn) AS match_number, MIN(season) AS season,
       SUM(rt)::BIGINT AS total_runs_scored,
       (COUNT(*) FILTER (WHERE player_out NOT IN ('', '-')))::BIGINT AS total_wickets_taken,
       (COUNT(*) FILTER (WHERE rb = 6))::BIGINT AS total_6,
       (COUNT(*) FILTER (WHERE rb = 4))::BIGINT AS total_4,
       string_agg(t, ' ' ORDER BY o NULLS FIRST, b NULLS FIRST, t) AS runs_in_each_over
FROM r GROUP BY source_file
