-- Literal match report: one row per match key (match_number as a number, '' or text as 0).
WITH r AS (
  SELECT COALESCE(CASE WHEN regexp_full_match(match_number, '[0-9]+') THEN TRY_CAST(match_number AS INTEGER) END, 0) AS k,
         COALESCE(CASE WHEN regexp_full_match(runs_total, '[0-9]+') THEN TRY_CAST(runs_total AS BIGINT) END, 0) AS rt,
         COALESCE(CASE WHEN regexp_full_match(runs_batter, '[0-9]+') THEN TRY_CAST(runs_batter AS BIGINT) END, 0) AS rb,
         "over", ballno, runs_total,
         CASE WHEN regexp_full_match(regexp_extract(source_file, '^(.*)\.csv$', 1), '[0-9]+')
              THEN TRY_CAST(regexp_extract(source_file, '^(.*)\.csv$', 1) AS BIGINT) END AS file_no
  FROM delivery_rows)
SELECT row_number() OVER (ORDER BY k) AS match_id,
       k AS match_number,
       SUM(rt)::BIGINT AS total_runs_scored,
       COUNT(*)::BIGINT AS total_wickets_taken,
       COUNT(*)::BIGINT AS total_6,
       (COUNT(*) FILTER (WHERE rb = 4))::BIGINT AS total_4,
       left(string_agg("over" || '.' || ballno || ':' || runs_total, ' '
                       ORDER BY "over", ballno, file_no NULLS FIRST, runs_total), 255) AS runs_in_each_over
FROM r GROUP BY k
