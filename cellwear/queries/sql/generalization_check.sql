-- Validation error against test error, per model.
-- uses: scored_predictions
SELECT model_version, sqrt(avg(miss * miss) FILTER (eval_set = 'test')) AS test_rmse,
       sqrt(avg(miss * miss) FILTER (eval_set = 'validation')) AS validation_rmse,
       validation_rmse / nullif(test_rmse, 0) - 1 AS rmse_increase, validation_rmse <= 1.2e0 * test_rmse AS passed
FROM scored_predictions
GROUP BY model_version
