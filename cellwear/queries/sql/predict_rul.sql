-- The estimate of the deployed tree model at every cycle past warm-up.
-- uses: leaves_reached
SELECT series, cell_id, cycle_index, rul, sum(leaf_value) AS predicted_rul, model_version
FROM leaves_reached
GROUP BY ALL
