-- The latest estimate of each cell in service.
-- uses: tree_residual_intervals, applicability_flags
WITH in_service AS (
    SELECT series, cell_id, max(cycle_index) AS cycle_index, arg_max(soh, cycle_index) AS soh
    FROM stored_cycles
    GROUP BY series, cell_id
    HAVING count(rul) = 0
)
SELECT series, cell_id, cycle_index, soh, rul_cycles, lower_bound, upper_bound, lower_bound <= 20 AS due, in_range
FROM in_service
JOIN tree_residual_intervals USING (series, cell_id, cycle_index)
JOIN applicability_flags USING (series, cell_id, cycle_index)
