-- The model to deploy.
-- uses: scored_predictions
WITH models AS (
    SELECT model_version, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse
    FROM scored_predictions
    WHERE eval_set = 'test'
    GROUP BY model_version
), gains AS (
    SELECT *, 1 - rmse / (SELECT nullif(rmse, 0) FROM models WHERE model_version = 'trees-v1') AS gain FROM models
), choice AS (
    SELECT if(gain > 0.05e0 OR 'trees-v1' NOT IN (SELECT model_version FROM models), model_version, 'trees-v1')
    FROM gains
    ORDER BY rmse, model_version
    LIMIT 1
)
SELECT *, model_version = (SELECT * FROM choice) AS chosen FROM gains
