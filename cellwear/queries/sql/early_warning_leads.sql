-- The first alarm of each model for each cell.
-- uses: scored_predictions
SELECT model_version, eval_set, cell_id, min(cycle_index) FILTER (y_pred <= 20) AS alarm_cycle,
       first(y_true ORDER BY cycle_index, prediction_id) FILTER (y_pred <= 20) AS lead_cycles,
       coalesce(lead_cycles >= 20, false) AS warned_in_time
FROM scored_predictions
GROUP BY model_version, eval_set, cell_id
