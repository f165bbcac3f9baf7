-- Tree estimates with a 90% interval from the errors on test cells.
-- uses: predict_rul, split_named_cells
WITH residuals AS (
    SELECT rul - predicted_rul AS residual
    FROM predict_rul JOIN split_named_cells USING (series, cell_id, cycle_index)
    WHERE split = 'test'
)
SELECT series, cell_id, cycle_index, predicted_rul AS rul_cycles,
       predicted_rul + (SELECT quantile_cont(residual, 0.05) FROM residuals) AS lower_bound,
       predicted_rul + (SELECT quantile_cont(residual, 0.95) FROM residuals) AS upper_bound,
       0.9e0 AS confidence_level
FROM predict_rul
