-- Errors and coverage per model, set and UTC day, each prediction counted once.
-- uses: scored_predictions
SELECT model_version, eval_set, make_timestamp(epoch_us(logged_at))::DATE AS log_day, count(*) AS n_predictions,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(covered) AS coverage
FROM (SELECT DISTINCT ON (prediction_id) * FROM scored_predictions)
GROUP BY ALL
