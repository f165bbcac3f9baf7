-- The last 30 cycles of each cell.
SELECT series, cell_id, count(*) AS n_cycles, list(cycle_index ORDER BY cycle_index) AS cycle_indexes,
       list([discharge_capacity, voltage_mean, voltage_min, voltage_max, temp_mean, temp_max, soh]
            ORDER BY cycle_index) AS sequence
FROM (SELECT * FROM stored_cycles
      QUALIFY row_number() OVER (PARTITION BY series, cell_id ORDER BY cycle_index DESC) <= 30)
GROUP BY series, cell_id
