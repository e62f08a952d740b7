-- Literal player report: batter rows and bowler rows, bowlers credited with
-- every row they bowled and the global match count.
WITH r AS (
  SELECT batter, bowler,
         COALESCE(CASE WHEN regexp_full_match(match_number, '[0-9]+') THEN TRY_CAST(match_number AS INTEGER) END, 0) AS k,
         COALESCE(CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END, 0) AS rb
  FROM delivery_rows),
g AS (SELECT COUNT(DISTINCT k) AS m FROM r),
bat AS (SELECT batter, COUNT(DISTINCT k) AS m, SUM(rb) AS runs FROM r GROUP BY batter),
bowl AS (SELECT bowler, COUNT(*) AS w FROM r GROUP BY bowler),
bb AS (SELECT batter FROM bat ORDER BY runs DESC, batter ASC LIMIT 1),
bw AS (SELECT bowler FROM bowl ORDER BY w DESC, bowler ASC LIMIT 1),
u AS (
  SELECT batter || ' (Batter)' AS player_name, m::BIGINT AS total_matches_played,
         runs::BIGINT AS total_runs_scored, NULL::BIGINT AS total_wickets_taken,
         runs / m AS batting_average, NULL::DOUBLE AS bowling_average,
         (SELECT batter FROM bb) || ' (Batter)' AS best_batsman, NULL::VARCHAR AS best_bowler
  FROM bat
  UNION ALL
  SELECT bowler || ' (Bowler)', (SELECT m FROM g)::BIGINT, NULL::BIGINT, w::BIGINT,
         NULL::DOUBLE, w / (SELECT m FROM g), NULL::VARCHAR, (SELECT bowler FROM bw) || ' (Bowler)'
  FROM bowl)
SELECT row_number() OVER (ORDER BY player_name) AS player_id, * FROM u
