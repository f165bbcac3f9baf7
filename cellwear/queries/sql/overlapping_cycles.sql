-- Cycle numbers that several files of a cell share.
-- uses: readings
WITH parts AS (
    SELECT series, cell_id, cycle_index, file_id, count(*) AS n_rows,
           max(discharge_capacity_ah) FILTER (current_a < 0) AS capacity
    FROM readings
    GROUP BY ALL
)
SELECT series, cell_id, cycle_index, count(*) AS n_files, min(file_id) AS first_file_id,
       max(file_id) AS last_file_id, sum(n_rows)::BIGINT AS n_samples,
       CASE WHEN count(capacity) >= 2 THEN max(capacity) - min(capacity) END AS capacity_spread
FROM parts
GROUP BY series, cell_id, cycle_index
HAVING count(*) >= 2
