-- Statistics of every discharge.
-- uses: readings
SELECT series, cell_id, cycle_index, count(*) AS n_samples, max(discharge_capacity_ah) AS discharge_capacity,
       avg(voltage_v) AS voltage_mean, min(voltage_v) AS voltage_min, max(voltage_v) AS voltage_max,
       avg(temperature_c) AS temp_mean, max(temperature_c) AS temp_max
FROM readings
WHERE current_a < 0
GROUP BY series, cell_id, cycle_index
