-- Newest row (largest id) per season year; rows without a year all stay.
SELECT * FROM season_report WHERE season_year IS NULL
UNION ALL
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY season_year ORDER BY season_id DESC) AS n
  FROM season_report WHERE season_year IS NOT NULL) WHERE n = 1
