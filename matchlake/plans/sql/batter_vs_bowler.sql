-- Head-to-head record per (batter, bowler) over identical-rows-once data.
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
r AS (
  SELECT batter, bowler, player_out,
         CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END AS rb,
         CASE WHEN regexp_full_match(wides, '[0-9]+') THEN TRY_CAST(wides AS BIGINT) END AS wd,
         (player_out NOT IN ('', '-') AND kind NOT IN ('run out', 'retired hurt', 'retired out', 'retired not out', 'obstructing the field')) AS cd
  FROM u)
SELECT batter, bowler, COUNT(*) FILTER (WHERE wd = 0) AS balls, SUM(rb) AS runs,
       COUNT(*) FILTER (WHERE rb = 4) AS fours, COUNT(*) FILTER (WHERE rb = 6) AS sixes,
       COUNT(*) FILTER (WHERE cd AND player_out = batter) AS dismissals
FROM r GROUP BY batter, bowler
