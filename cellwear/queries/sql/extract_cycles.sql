-- Believable cycles up to the end of life, with health and remaining life.
-- uses: cycle_summary, state_of_health, end_of_life
SELECT series, cell_id, cycle_index, cycle_summary.discharge_capacity, voltage_mean, voltage_min, voltage_max,
       temp_mean, temp_max, soh, eol_cycle - cycle_index AS rul
FROM cycle_summary
JOIN state_of_health USING (series, cell_id, cycle_index)
JOIN end_of_life USING (series, cell_id)
WHERE status = 'ok' AND (eol_cycle IS NULL OR cycle_index <= eol_cycle)
