-- The workbooks of every cell, numbered in loading order and by age.
WITH files AS (
    SELECT split_part(path, '/', 1) AS series, split_part(path, '/', 2) AS cell_id,
           split_part(path, '/', 3) AS file_name, octet_length(content) AS size_bytes, modified_at
    FROM workbooks
    WHERE len(string_split(path, '/')) = 3 AND (path LIKE '%.xlsx' OR path LIKE '%.xls')
)
SELECT series, cell_id, file_name, size_bytes,
       row_number() OVER (PARTITION BY series, cell_id ORDER BY file_name LIKE '%.xls', file_name) AS file_seq,
       row_number() OVER (PARTITION BY series, cell_id ORDER BY modified_at, file_name) AS time_seq
FROM files
WHERE series IN (SELECT series FROM cell_series)
