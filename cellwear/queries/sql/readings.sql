-- The samples of numbered cycles, with NaN as null.
SELECT series, cell_id, cycle_index, file_id, row_seq, step_index,
       if(isnan(step_time), NULL, step_time) AS step_time,
       if(isnan(current_a), NULL, current_a) AS current_a,
       if(isnan(voltage_v), NULL, voltage_v) AS voltage_v,
       if(isnan(discharge_capacity_ah), NULL, discharge_capacity_ah) AS discharge_capacity_ah,
       if(isnan(temperature_c), NULL, temperature_c) AS temperature_c
FROM cell_samples
WHERE cycle_index IS NOT NULL
