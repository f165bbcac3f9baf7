-- The charge drawn so far and the relative place in the history of the cell.
SELECT series, cell_id, cycle_index,
       sum(discharge_capacity) OVER (cell ORDER BY cycle_index) AS cumulative_capacity,
       (cycle_index - min(cycle_index) OVER cell)
           / (max(cycle_index) OVER cell - min(cycle_index) OVER cell + 1e-8) AS cycle_norm
FROM stored_cycles
WINDOW cell AS (PARTITION BY series, cell_id)
