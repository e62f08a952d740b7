-- Landings per file name and the version that counts (latest, ties by greatest text).
WITH c AS (
  SELECT file_name, modified_at, size_bytes,
         row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, content DESC) AS n
  FROM match_files)
SELECT m.file_name, COUNT(*) AS landings, COUNT(DISTINCT m.content) AS versions,
       ANY_VALUE(c.modified_at) AS chosen_modified_at, ANY_VALUE(c.size_bytes) AS chosen_size,
       MIN(m.modified_at) AS first_modified_at
FROM match_files m JOIN c ON c.file_name = m.file_name AND c.n = 1
GROUP BY m.file_name
