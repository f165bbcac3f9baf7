-- The split of every stored cycle.
SELECT series, cell_id, cycle_index, dataset,
       CASE dataset
           WHEN 'primary'
           THEN if(cell_id IN (SELECT cell_id FROM holdout_cells WHERE held_for = 'test'), 'test', 'train')
           ELSE if(cell_id IN (SELECT cell_id FROM holdout_cells WHERE held_for = 'validation'), 'validation', 'unused')
       END AS split
FROM stored_cycles JOIN cell_series USING (series)
