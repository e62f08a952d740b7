-- Ten leading bowler-credited wicket takers per season.
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
s AS (SELECT season, bowler, COUNT(*) AS wickets FROM u
      WHERE player_out NOT IN ('', '-')
        AND kind NOT IN ('run out', 'retired hurt', 'retired out', 'retired not out', 'obstructing the field')
      GROUP BY season, bowler),
k AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY wickets DESC, bowler) AS "rank" FROM s)
SELECT season, "rank"::INTEGER AS "rank", bowler, wickets FROM k WHERE "rank" <= 10
