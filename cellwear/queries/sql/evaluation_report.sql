-- Errors, coverage and early-warning rate per model and set.
-- uses: scored_predictions, early_warning_leads
SELECT model_version, eval_set, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       100 * avg(abs(miss / y_true)) FILTER (y_true != 0) AS mape, avg(covered) AS coverage,
       100 * count(DISTINCT cell_id) FILTER (warned_in_time) / count(DISTINCT cell_id) AS early_warning_rate
FROM scored_predictions JOIN early_warning_leads USING (model_version, eval_set, cell_id)
GROUP BY model_version, eval_set
