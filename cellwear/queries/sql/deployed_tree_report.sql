-- The accuracy of the deployed tree model on the held-out cells.
-- uses: predict_rul, tree_residual_intervals, split_named_cells
WITH held_out AS (
    SELECT *, predicted_rul - rul AS miss,
           min(cycle_index) FILTER (predicted_rul <= 20) OVER (PARTITION BY series, cell_id) AS alarm_cycle
    FROM predict_rul
    JOIN tree_residual_intervals USING (series, cell_id, cycle_index)
    JOIN split_named_cells USING (series, cell_id, cycle_index)
    WHERE split IN ('test', 'validation') AND rul IS NOT NULL
)
SELECT model_version, split AS eval_set, count(*) AS n_rows, count(DISTINCT (series, cell_id)) AS n_cells,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, 100 * avg(abs(miss / rul)) FILTER (rul != 0) AS mape,
       avg((rul BETWEEN lower_bound AND upper_bound)::INT) AS coverage,
       100 * count(*) FILTER (cycle_index = alarm_cycle AND rul >= 20) / n_cells AS early_warning_rate
FROM held_out
GROUP BY model_version, split
