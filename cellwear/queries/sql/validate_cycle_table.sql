-- Breaches of the rules of a cycle table, per cell.
WITH compared AS (
    SELECT *, lag(rul IGNORE NULLS) OVER (PARTITION BY series, cell_id ORDER BY cycle_index) AS previous_rul
    FROM stored_cycles
), cells AS (
    SELECT series, cell_id, count(*) AS n_rows, count(*) FILTER (soh NOT BETWEEN 0 AND 1) AS n_bad_soh,
           count(*) FILTER (discharge_capacity <= 0) AS n_bad_capacity, count(*) FILTER (rul < 0) AS n_negative_rul,
           count(*) FILTER (rul > previous_rul) AS n_rul_rises, count(rul) NOT IN (0, count(*)) AS partly_labelled,
           count(rul) > 0 AND min(rul) != 0 AS misses_zero
    FROM compared
    GROUP BY series, cell_id
)
SELECT *, greatest(n_bad_soh, n_bad_capacity, n_negative_rul, n_rul_rises) = 0
          AND NOT partly_labelled AND NOT misses_zero AS passed
FROM cells
