-- Literal season report: per raw season, leaders taken over the whole table.
WITH r AS (
  SELECT season, venue, winner, batter, bowler,
         COALESCE(CASE WHEN regexp_full_match(match_number, '[0-9]+') THEN TRY_CAST(match_number AS INTEGER) END, 0) AS k,
         COALESCE(CASE WHEN regexp_full_match(runs_total, '[0-9]+') THEN TRY_CAST(runs_total AS BIGINT) END, 0) AS rt,
         COALESCE(CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END, 0) AS rb
  FROM delivery_rows),
v AS (SELECT venue FROM r GROUP BY venue ORDER BY COUNT(DISTINCT k) DESC, venue LIMIT 1),
s AS (SELECT batter FROM r GROUP BY batter ORDER BY SUM(rt) DESC, batter LIMIT 1),
w AS (SELECT bowler FROM r GROUP BY bowler ORDER BY COUNT(*) DESC, bowler LIMIT 1)
SELECT row_number() OVER (ORDER BY season) AS season_id,
       season,
       CASE WHEN regexp_full_match(split_part(season, '/', 1), '[0-9]+') THEN TRY_CAST(split_part(season, '/', 1) AS INTEGER) END AS season_year,
       COUNT(DISTINCT k)::BIGINT AS total_matches_played,
       SUM(rt)::DOUBLE AS total_runs_scored,
       COUNT(*)::BIGINT AS total_wickets_taken,
       SUM(rt) / COUNT(DISTINCT k) AS average_runs_per_match,
       COUNT(*) / COUNT(DISTINCT k) AS average_wickets_per_match,
       (SELECT venue FROM v) AS most_popular_venue,
       COUNT(DISTINCT winner)::BIGINT AS team_performance_across_season,
       (COUNT(*) FILTER (WHERE rb = 6))::BIGINT AS total_6,
       (COUNT(*) FILTER (WHERE rb = 4))::BIGINT AS total_4,
       (SELECT batter FROM s) AS max_run_scorer,
       (SELECT bowler FROM w) AS max_wicket_taker
FROM r GROUP BY season
