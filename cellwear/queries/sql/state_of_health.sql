-- The verdict of cleaning on every cycle, and the health of those that pass.
-- uses: cycle_summary
SELECT series, cell_id, cycle_index, discharge_capacity, nominal_capacity_ah,
       CASE WHEN discharge_capacity IS NULL THEN 'missing'
            WHEN discharge_capacity <= 0.1e0 THEN 'too_low'
            WHEN discharge_capacity >= nominal_capacity_ah * 1.1e0 THEN 'too_high'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN least(discharge_capacity / nominal_capacity_ah, 1) END AS soh
FROM cycle_summary JOIN cell_series USING (series)
