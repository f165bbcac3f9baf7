-- Health and capacity 1, 2 and 5 rows earlier.
SELECT series, cell_id, cycle_index,
       lag(soh, 1) OVER history AS soh_lag_1, lag(discharge_capacity, 1) OVER history AS capacity_lag_1,
       lag(soh, 2) OVER history AS soh_lag_2, lag(discharge_capacity, 2) OVER history AS capacity_lag_2,
       lag(soh, 5) OVER history AS soh_lag_5, lag(discharge_capacity, 5) OVER history AS capacity_lag_5
FROM stored_cycles
WINDOW history AS (PARTITION BY series, cell_id ORDER BY cycle_index)
