-- Career batting record per batter; outs count rows anywhere naming the player out.
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
r AS (
  SELECT source_file, batter, player_out,
         CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END AS rb,
         CASE WHEN regexp_full_match(wides, '[0-9]+') THEN TRY_CAST(wides AS BIGINT) END AS wd
  FROM u),
b AS (SELECT batter, COUNT(DISTINCT source_file) AS matches, SUM(rb) AS runs,
             COUNT(*) FILTER (WHERE wd = 0) AS balls, COUNT(*) FILTER (WHERE rb = 4) AS fours,
             COUNT(*) FILTER (WHERE rb = 6) AS sixes
      FROM r GROUP BY batter),
o AS (SELECT player_out AS batter, COUNT(*) AS outs FROM r GROUP BY player_out)
SELECT b.batter, matches, runs, balls, fours, sixes, COALESCE(outs, 0) AS outs,
       CASE WHEN COALESCE(outs, 0) > 0 THEN runs / outs END AS average,
       CASE WHEN balls > 0 THEN 100.0 * runs / balls END AS strike_rate
FROM b LEFT JOIN o ON o.batter = b.batter
