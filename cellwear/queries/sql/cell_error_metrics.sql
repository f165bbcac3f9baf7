-- Errors per model and cell.
-- uses: scored_predictions
SELECT model_version, eval_set, cell_id, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       100 * avg(abs(miss / y_true)) FILTER (y_true != 0) AS mape
FROM scored_predictions
GROUP BY ALL
