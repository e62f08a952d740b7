-- Corrected player report: matches are source files, wickets are dismissals credited to the bowler.
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
r AS (
  SELECT source_file, batter, bowler,
         CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END AS rb,
         (player_out NOT IN ('', '-') AND kind NOT IN ('run out', 'retired hurt', 'retired out', 'retired not out', 'obstructing the field')) AS cd
  FROM u),
bat AS (SELECT batter, COUNT(DISTINCT source_file) AS m, SUM(rb) AS runs FROM r GROUP BY batter),
bowl AS (SELECT bowler, COUNT(DISTINCT source_file) AS m, COUNT(*) FILTER (WHERE cd) AS w FROM r GROUP BY bowler),
bb AS (SELECT batter FROM bat ORDER BY runs DESC NULLS LAST, batter LIMIT 1),
bw AS (SELECT bowler FROM bowl ORDER BY w DESC, bowler LIMIT 1)
SELECT batter || ' (Batter)' AS player_name, m::BIGINT AS total_matches_played, runs::BIGINT AS total_runs_scored,
       NULL::BIGINT AS total_wickets_taken, runs / m AS batting_average, NULL::DOUBLE AS bowling_average,
       (SELECT batter FROM bb) || ' (Batter)' AS best_batsman, NULL::VARCHAR AS best_bowler
FROM bat
UNION ALL
SELECT bowler || ' (Bowler)', m::BIGINT, NULL::BIGINT, w::BIGINT, NULL::DOUBLE, w / m, NULL::VARCHAR,
       (SELECT bowler FROM bw) || ' (Bowler)'
FROM bowl
