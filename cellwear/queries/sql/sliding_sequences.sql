-- Every run of 30 training rows of a cell.
-- uses: feature_matrix
SELECT series, cell_id, cycle_index, first_value(cycle_index) OVER run AS first_cycle_index, rul,
       list([discharge_capacity, voltage_mean, voltage_min, voltage_max, temp_mean, temp_max, soh]) OVER run AS sequence
FROM feature_matrix
WINDOW run AS (PARTITION BY series, cell_id ORDER BY cycle_index ROWS 29 PRECEDING)
QUALIFY count(*) OVER run = 30
