-- The features of the highest cycle of each cell.
-- uses: rolling_features, lag_features, cumulative_features
SELECT * EXCLUDE (cycle_norm)
FROM (SELECT series, cell_id, max(cycle_index) AS cycle_index, arg_max(soh, cycle_index) AS soh
      FROM stored_cycles GROUP BY series, cell_id)
JOIN rolling_features USING (series, cell_id, cycle_index)
JOIN lag_features USING (series, cell_id, cycle_index)
JOIN cumulative_features USING (series, cell_id, cycle_index)
