-- Dismissals per season and kind with the kind's share of the season.
WITH u AS (SELECT DISTINCT * FROM delivery_rows),
s AS (SELECT season, kind, COUNT(*) AS dismissals FROM u WHERE player_out NOT IN ('', '-') GROUP BY season, kind)
SELECT season, kind, dismissals, dismissals / SUM(dismissals) OVER (PARTITION BY season) AS share FROM s
