-- Cycles outside the conditions that the models are meant for.
SELECT series, cell_id, cycle_index, temp_mean < 5 AS too_cold, temp_mean > 40 AS too_hot,
       cycle_index <= 20 AS early_life, chemistry != 'LiCoO2' AS other_chemistry,
       (too_cold OR too_hot OR early_life OR other_chemistry) IS FALSE AS in_range
FROM stored_cycles LEFT JOIN cell_series USING (series)
