-- Ten highest run scorers per season.
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
s AS (SELECT season, batter,
             SUM(CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END) AS runs
      FROM u GROUP BY season, batter),
k AS (SELECT *, row_number() OVER (PARTITION BY season ORDER BY runs DESC NULLS LAST, batter) AS "rank" FROM s)
SELECT season, "rank"::INTEGER AS "rank", batter, runs FROM k WHERE "rank" <= 10
