-- All features of the cycles past warm-up, labelled or not.
-- uses: rolling_features, lag_features, cumulative_features
SELECT series, * EXCLUDE (series)
FROM stored_cycles
JOIN rolling_features USING (series, cell_id, cycle_index)
JOIN lag_features USING (series, cell_id, cycle_index)
JOIN cumulative_features USING (series, cell_id, cycle_index)
WHERE series IN (SELECT series FROM cell_series) AND soh_lag_5 IS NOT NULL
